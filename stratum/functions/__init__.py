"""Column expressions. Everything here is a native Spark expression unless noted."""

