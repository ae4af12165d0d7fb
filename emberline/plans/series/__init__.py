"""Jobs that transform per-sensor time series."""
