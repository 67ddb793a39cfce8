"""Batch jobs and reports that take DataFrames and output paths and return DataFrames."""
