"""Credit scoring on Spark: clean dirty records, learn features, train classifiers and score."""

__version__ = "0.1.0"
