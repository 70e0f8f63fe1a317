"""Column expressions. All use built-in Spark functions and never raise on malformed values."""
