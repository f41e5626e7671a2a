"""Shared DataFrame transformations: counts, suppression, joins and graph traversal."""
