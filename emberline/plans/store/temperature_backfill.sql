SELECT sensor, epoch_ms(ms) AS point_time, coalesce(expected, stored) AS temperature,
    CASE WHEN stored IS NULL THEN 'inserted' WHEN expected IS NULL THEN 'untouched'
        WHEN expected = stored THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored_temperatures
FULL JOIN (
    SELECT * FROM expected_temperatures
    WHERE epoch_ms(ms) >= TIMESTAMP '2025-03-04' AND epoch_ms(ms) < TIMESTAMP '2025-03-07'
) USING (sensor, ms)
