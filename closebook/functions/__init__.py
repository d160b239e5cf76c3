"""Column expressions shared by the operators. String arguments are Spark SQL expressions."""
