SELECT sensor_id, sensor_number, coalesce(source_rows, 0) AS matches,
    count(DISTINCT reading_id) AS readings,
    CASE WHEN sensor_number IS NULL THEN 'not_numeric' WHEN source_rows IS NULL THEN 'no_row'
        WHEN pressure IS NULL THEN 'null_pressure' WHEN source_rows > 1 THEN 'ambiguous'
        ELSE 'found' END AS outcome
FROM readings
LEFT JOIN table_pressures USING (sensor_number)
GROUP BY ALL
