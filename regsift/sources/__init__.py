"""Data sources: Parquet tables and landing directories of CSV files."""
