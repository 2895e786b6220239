"""Reusable DataFrame operators: key assignment, set difference and data-quality checks."""
