"""Readers for stored tables, the CSV lake, a relational database and the exchange."""
