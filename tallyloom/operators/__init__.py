"""Reusable DataFrame operators. They take column names and do not depend on any particular table schema."""
