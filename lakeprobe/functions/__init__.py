"""Column expressions shared by the operators.  All are native Spark expressions."""
