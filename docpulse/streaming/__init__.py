"""Structured Streaming jobs: the landing folder as a file stream and the
app-events topic maintained into raw, fact and report tables."""
