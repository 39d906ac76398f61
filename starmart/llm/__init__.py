"""Operators that prepare text corpora for training language models: duplicates, quality, mixing, packing, archives."""
