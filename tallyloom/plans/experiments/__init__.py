"""Controlled experiments on user behaviour."""
