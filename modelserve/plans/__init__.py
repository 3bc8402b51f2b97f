"""Batch jobs over a data folder: each reads the stored tables it needs and
returns the job's result as a DataFrame."""
