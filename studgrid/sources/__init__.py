"""Readers and writers: Parquet extracts, CSV folders, the table store and exports."""
