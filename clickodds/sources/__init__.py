"""Readers and writers for click logs, score files and stored tables."""
