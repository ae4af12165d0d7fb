"""Streaming jobs that monitor each sensor."""
