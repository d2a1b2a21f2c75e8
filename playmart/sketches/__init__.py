"""Approximate aggregations using bounded-size sketches, and input sampling for test runs."""
