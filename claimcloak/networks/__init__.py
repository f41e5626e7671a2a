"""Links between organisations based on ownership, shared patients and staff moving together."""
