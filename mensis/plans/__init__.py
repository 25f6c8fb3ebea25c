"""Whole jobs: build the panel, explore it, and evaluate the forecasters."""
