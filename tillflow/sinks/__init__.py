"""Parquet sinks whose writes are safe to retry after a failure."""
