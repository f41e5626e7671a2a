"""Disclosure control: information loss, small-cell suppression in breakdowns, and residual risk."""
