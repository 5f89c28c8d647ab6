"""Readers and writers: landed tables, landing files, CSV exports and partitioned sinks."""
