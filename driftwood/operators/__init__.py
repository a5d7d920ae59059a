"""Relational building blocks, skew-safe ranking and bounded-memory sketches."""
