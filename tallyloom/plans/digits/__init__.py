"""Classify small images of digits."""
