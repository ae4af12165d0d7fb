"""Structured Streaming jobs. Each takes its sources, tables and checkpoint as parameters."""
