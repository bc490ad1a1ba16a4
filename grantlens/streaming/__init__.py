"""Structured Streaming jobs: running claim dates, supplier spend and the current-lines upsert."""
