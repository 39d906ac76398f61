"""DataFrame operators: pure functions from DataFrames to DataFrames, usable with ``df.transform``."""
