"""Column expressions that use only Spark built-in functions, plus a few scalar helpers."""
