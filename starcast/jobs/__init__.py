"""Batch jobs. Each takes DataFrames and an output path, and returns a DataFrame and a report."""
