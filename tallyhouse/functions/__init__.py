"""Column expressions for pricing, labels, strict JSON field parsing and name normalization."""
