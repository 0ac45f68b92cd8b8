"""Readers: Parquet tables with declared schemas, CSV files, JDBC databases."""
