"""Jobs that estimate counts and quantiles."""
