"""Song and artist similarity based on co-listening, name or location."""
