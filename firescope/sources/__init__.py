"""Readers and writers: delivered tables, CSV, JDBC, catalog tables and date-partitioned tables."""
