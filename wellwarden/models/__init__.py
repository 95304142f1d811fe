"""Models that train on data before a cutoff and score the data after it."""
