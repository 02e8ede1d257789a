"""Structured Streaming versions of the dedup, counting, repair and enrichment jobs."""
