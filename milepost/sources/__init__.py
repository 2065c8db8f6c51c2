"""Readers and writers for files, CSV, Avro, JDBC, catalog tables and the warehouse table."""
