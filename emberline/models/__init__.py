"""Models trained on sensor readings: baselines, regressions, forecasts, classifiers and clusters."""
