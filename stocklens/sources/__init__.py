"""Readers and writers: Parquet ERP extracts, JDBC, snapshots and delimited text."""
