"""Jobs that build points and maintain the time-series store."""
