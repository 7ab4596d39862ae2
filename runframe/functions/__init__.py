"""Column expressions and constants: physical properties, labels, times and statistics."""
