"""Readers and writers: landed export tables, CSV and Parquet zones, warehouse sinks."""
