"""Column expressions. All use built-in Spark functions and run in Spark's generated code."""
