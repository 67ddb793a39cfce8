"""Queries on prices and recorded costs."""
