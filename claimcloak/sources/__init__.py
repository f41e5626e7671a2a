"""Discover tables containing tax identifiers and union them into a single set of records."""
