"""Fixtures shared with the other tests."""
