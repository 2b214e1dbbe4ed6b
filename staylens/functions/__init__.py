"""Column expressions: booking dates, stay classes, visit keys and JSON fields."""
