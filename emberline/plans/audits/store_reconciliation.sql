SELECT sensor, epoch_ms(ms)::DATE AS point_date, count(*) FILTER (expected = stored) AS matching,
    count(*) FILTER (expected <> stored) AS differing, count(*) FILTER (stored IS NULL) AS missing,
    count(*) FILTER (expected IS NULL) AS unexpected
FROM stored_temperatures
FULL JOIN expected_temperatures USING (sensor, ms)
GROUP BY 1, 2
