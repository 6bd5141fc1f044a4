"""Column expressions for timestamps, probabilities, hashes and raw text fields."""
