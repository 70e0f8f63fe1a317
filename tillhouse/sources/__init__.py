"""Readers and writers for workbooks, delivery files, JDBC databases and the Parquet warehouse."""
