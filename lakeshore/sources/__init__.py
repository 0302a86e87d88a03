"""Readers and writers: Parquet tables, delimited text dumps, JDBC, staged
Parquet copies and landed API responses."""
