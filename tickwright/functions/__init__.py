"""Column expressions: JSON inspection, time handling and ordered sequences."""
