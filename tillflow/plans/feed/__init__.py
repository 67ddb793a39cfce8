"""Producer-side queries."""
