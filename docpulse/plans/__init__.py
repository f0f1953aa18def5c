"""Logical plans: loading runs, table builders, reports and data-quality checks."""
