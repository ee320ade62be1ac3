"""Declared schemas, schema-checked readers and versioned output folders."""
