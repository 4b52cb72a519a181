"""Domain-agnostic DataFrame operators that perform well on skewed data."""
