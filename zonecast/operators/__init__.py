"""Reusable DataFrame operators: latest-per-key, splits and folds, sequences."""
