"""Column expressions: JSON documents, typed extraction, sentinels and text rules."""
