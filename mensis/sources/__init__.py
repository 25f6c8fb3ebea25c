"""Readers and cleaners for the raw sources, plus panel persistence."""
