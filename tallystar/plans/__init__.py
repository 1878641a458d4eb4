"""Jobs that write to the warehouse. Each is safe to rerun, and returns and logs its counts."""
