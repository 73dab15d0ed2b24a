"""Column expressions for text, dates and exact arithmetic, using only Spark built-ins."""
