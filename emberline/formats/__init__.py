"""Column functions for the wire formats used by the topics and the time-series store."""
