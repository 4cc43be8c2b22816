"""Readers and writers: Parquet tables, CSV extracts, seed files, JDBC, landing syncs, publishing."""
