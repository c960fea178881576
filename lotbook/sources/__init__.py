"""Readers and writers for landing files, database tables and the Parquet stores."""
