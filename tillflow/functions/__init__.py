"""Column expressions for money, timestamps, the message format and sender log parsing."""
