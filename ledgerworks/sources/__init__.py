"""Readers and writers: input tables, DBF files, JDBC, loaders and sinks."""
