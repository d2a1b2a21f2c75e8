"""Readers and writers for JSON feeds, CSV exports, Parquet tables and scratch space.

Every path may be a URI of any file system that Hadoop is configured for.
"""
