"""Reusable DataFrame operators: event normalization, first-wins dedup,
stable numbering, graph traversal and sampling."""
