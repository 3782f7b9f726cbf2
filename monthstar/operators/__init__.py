"""Reusable DataFrame operators: keys, lookups, history, conform, publish, joins, checks."""
