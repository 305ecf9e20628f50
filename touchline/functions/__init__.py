"""Column expressions for cleaning source values. All are built-in Spark expressions."""
