"""Queries on the payloads and transport of raw messages."""
