"""Quote-aware conversion between the raw CSV export and typed tables."""
