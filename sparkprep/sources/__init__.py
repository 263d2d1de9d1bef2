"""Reading and writing tables: Parquet tables, CSV files and CSV text lines."""
