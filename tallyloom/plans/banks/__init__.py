"""Quarterly bank filings: group statistics, trends, forecasts, features, clusters and valuation."""
