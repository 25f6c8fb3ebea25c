"""Structured Streaming jobs over the quote and exchange-rate feeds."""
