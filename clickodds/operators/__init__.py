"""Reusable DataFrame transformations for features, splits, metrics and blending."""
