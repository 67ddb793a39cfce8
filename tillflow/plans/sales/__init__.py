"""Totals, trends and estimates over the stored till records."""
