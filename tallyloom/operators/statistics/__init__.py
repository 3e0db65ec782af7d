"""Descriptive statistics, hypothesis tests, outliers and matrix summaries."""
