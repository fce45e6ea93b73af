"""Recommender candidate generation (recall) on Spark: user similarity, Slope One and related jobs."""

__version__ = "0.1.0"
