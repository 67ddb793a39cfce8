"""Queries that fit models to the recorded sales."""
