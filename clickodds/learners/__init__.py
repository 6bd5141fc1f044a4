"""Distributed classifiers with a common fit, score and save interface."""
