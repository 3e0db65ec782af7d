"""Aggregation, statistical testing and forecasting of weekly sales time series."""
