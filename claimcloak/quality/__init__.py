"""Data quality checks on the claims that determine whether a release's counts are reliable."""
