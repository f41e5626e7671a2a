"""Structured Streaming jobs that incrementally update release outputs as claims arrive.

No job uses a watermark, so late claims are never dropped. Each result equals the batch result
for the same rows, regardless of arrival order or micro-batch boundaries.
"""
