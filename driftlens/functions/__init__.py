"""Column functions. Chained image functions share a single Arrow exchange per stage."""
