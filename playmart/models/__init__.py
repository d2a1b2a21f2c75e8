"""Machine learning models. Models that take a cutoff train only on data from before it."""
