"""Column expressions shared by the operators and jobs, implemented entirely with Spark built-in functions."""
