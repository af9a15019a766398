"""Column expressions: built-in Spark functions only, independent of the session time zone."""
