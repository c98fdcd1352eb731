"""Readers and writers at the edges: parquet tables, raw extracts, report files."""
