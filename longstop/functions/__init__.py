"""Column expressions shared by the jobs, implemented with Spark built-in functions only."""
