"""Column expressions: strict JSON, feed-line decoding, column-name cleaning, lineage and hashing."""
