"""Column expressions: parsing, seasons, results, probabilities and metrics."""
