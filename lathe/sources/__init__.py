"""Readers and writers: parquet tables, text file trees, catalog tables, JDBC and message topics."""
