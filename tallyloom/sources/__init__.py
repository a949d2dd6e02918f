"""Readers for Parquet tables, SQL databases, workbooks and saved web pages."""
