"""Readers for the raw inputs: landed event files, topic messages and stored tables."""
