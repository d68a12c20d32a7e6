"""Readers and writers: Parquet layers, versioned tables, delimited files, catalog tables, JDBC."""
