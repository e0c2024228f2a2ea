"""Models that transform the source tables into the two exhibits."""
