"""Incremental jobs. Each run processes the available data and stops; the next run resumes from the checkpoint."""
