"""Models trained on historical spreads, using Spark for the passes over the data."""
