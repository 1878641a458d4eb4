"""Data quality audits that report input issues and how a load will handle them."""
