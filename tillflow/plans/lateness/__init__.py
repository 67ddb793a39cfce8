"""Queries on late-arriving records and their impact."""
