"""Models for returns, demand and customers. Each is trained only on data before its cutoff date."""
