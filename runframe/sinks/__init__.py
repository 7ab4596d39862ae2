"""Output sinks: published tables, CSV exchange, and scratch space in shared storage."""
