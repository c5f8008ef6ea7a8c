"""Domain-agnostic DataFrame operators. Column names and thresholds are passed as arguments."""
