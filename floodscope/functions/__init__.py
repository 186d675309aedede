"""Column expressions shared by all jobs; every function returns a pyspark Column."""
