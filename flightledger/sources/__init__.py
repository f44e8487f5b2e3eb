"""Declared schemas, table readers, load jobs and the report sink."""
