"""Queries that run a streaming job over historical data until the input is exhausted."""
