"""Boosted-tree models on MLlib: fitting, validation, parameter search and scoring."""
