"""Structured Streaming jobs. Each takes a ``StreamRun``, streaming DataFrames and output paths."""
