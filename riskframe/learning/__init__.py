"""Boosted trees on MLlib: fitting, early stopping, scoring and hyperparameter search."""
