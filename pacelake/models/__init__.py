"""Per-athlete and population-level models fitted to athletes' training data."""
