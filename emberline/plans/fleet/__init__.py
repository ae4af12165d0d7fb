"""Jobs that report on the sensor fleet by model, team and location."""
