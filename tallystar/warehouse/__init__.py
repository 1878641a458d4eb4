"""Star schema storage: Parquet tables with atomic commits."""
