"""Feature preparation, model fitting on MLlib, clustering and evaluation."""
