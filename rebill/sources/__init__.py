"""Readers and writers: base tables, snapshots, JDBC and CSV reports."""
