"""Temporal folds, Spark ML fire-risk models and their evaluation."""
