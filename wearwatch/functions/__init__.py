"""Column expression builders and array helpers. Expressions are SQL strings to keep wide projections cheap to build."""
