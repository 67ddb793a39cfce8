"""Data sources: stored tables, message topics and historical replays."""
