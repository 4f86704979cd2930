"""Incremental upkeep of derived tables from change streams."""
