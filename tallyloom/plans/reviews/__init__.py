"""Term statistics, sentiment analysis and topic modeling for product and stay reviews."""
