"""Tests for the playmart package."""
