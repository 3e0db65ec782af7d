"""Short-term rental market analytics: hosts, calendars and price models."""
