"""Readers for Parquet extracts, directories of source files and relational databases."""
