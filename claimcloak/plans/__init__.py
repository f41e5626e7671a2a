"""The release pipeline: aggregation, suppression, pseudonymisation and publication."""
