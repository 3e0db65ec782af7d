"""Text processing on token DataFrames: normalization, term weighting, sentiment, topics, and page link analysis."""
