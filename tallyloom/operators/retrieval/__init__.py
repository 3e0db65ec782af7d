"""Chunking, embedding, nearest-neighbour search and prompt assembly."""
