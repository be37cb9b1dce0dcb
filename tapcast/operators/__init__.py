"""DataFrame transformations that give exact results on heavily skewed data."""
