"""Column expressions for row-level business rules. All use built-in Spark functions rather than UDFs."""
