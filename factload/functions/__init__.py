"""Column expressions for natural and surrogate keys, comparisons, timestamps and strict parsing."""
