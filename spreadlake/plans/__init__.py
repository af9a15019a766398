"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries connect the source tables to the operators and jobs. Those that write output do so in a new
workspace under the shared directory and return the written data. Each module has a `<module>_sql`
counterpart with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
