"""Collaborative filtering on Spark: clean ratings, fit models, recommend and evaluate."""

__version__ = "0.3.0"
