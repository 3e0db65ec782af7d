"""Yearly monitoring of accounts that own a large share of a fund."""
