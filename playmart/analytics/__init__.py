"""Analytics reports on song plays, listeners and usage over time."""
