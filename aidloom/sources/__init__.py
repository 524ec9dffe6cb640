"""Readers for the raw sources: Parquet tables, CSV text and files, workbook rows and stored pages."""
