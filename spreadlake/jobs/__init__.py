"""Batch jobs that take DataFrames as input and write to the given locations."""
