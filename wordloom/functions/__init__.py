"""Column expressions using Spark built-in functions. Arguments are column names or SQL."""
