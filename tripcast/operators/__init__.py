"""Reusable DataFrame operators: checks, dedup, joins, ranking and tables."""
