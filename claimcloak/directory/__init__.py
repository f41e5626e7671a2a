"""Build a directory of providers and the organisations they bill under."""
