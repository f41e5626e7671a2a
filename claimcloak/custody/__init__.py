"""Jobs for the key holder: choose a modulus, rotate keys, issue extracts and resolve tokens."""
