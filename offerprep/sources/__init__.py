"""Readers for Parquet tables, supplier workbooks and exported files."""
