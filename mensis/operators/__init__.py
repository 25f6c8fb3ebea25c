"""DataFrame-to-DataFrame operators over monthly panels keyed by area."""
