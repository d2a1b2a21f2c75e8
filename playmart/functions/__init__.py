"""Column expressions: time, text, geometry and JSON."""
