"""Structured Streaming jobs that incrementally update logs, features and scores."""
