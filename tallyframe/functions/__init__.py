"""Column expressions: tokenising text, parsing comma-separated fields,
encoding and decoding page-view row keys, hours of day."""
