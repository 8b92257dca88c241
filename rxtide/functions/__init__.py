"""Column expressions composed from Spark built-in functions. None of them triggers a Spark job."""
