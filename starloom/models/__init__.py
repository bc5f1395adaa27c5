"""Fitted models that support saving, loading, prediction and generating recommendation lists."""
