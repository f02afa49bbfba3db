"""Declared schemas, raw-table readers and the stored-table layer."""
