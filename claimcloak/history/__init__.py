"""Release history: incremental loads, adjustments, and differences between releases."""
