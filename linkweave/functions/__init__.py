"""Column expressions: HTML tokenizing, URL parsing and charset decoding."""
