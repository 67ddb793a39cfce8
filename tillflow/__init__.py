"""Event-time analytics for point-of-sale records, on Spark tables and streams."""

__version__ = "0.1.0"
