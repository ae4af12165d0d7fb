"""Test data, pure-Python reference implementations of the formats, and assertion helpers."""
