"""Column expressions: JSON records, UTF-8 text and member lists."""
