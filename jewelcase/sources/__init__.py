"""Readers and writers: Parquet tables, XML pages, JDBC and text export."""
