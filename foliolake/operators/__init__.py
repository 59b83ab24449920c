"""Reusable DataFrame operators: dedup, conform, joins, HTML extraction,
similarity joins, connected components and JSON-lines parsing."""
