"""Models trained on market data. Each is fitted on aggregates, so training takes about one pass over the data."""
