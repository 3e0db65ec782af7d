"""Retrieval-augmented question answering and evaluation over stored sites, papers and conversations."""
