"""Diagnostics for exact play-to-catalog matching, plus lenient and fuzzy alternatives."""
