SELECT reading_id, sensor_id,
    CASE WHEN sensor_number IS NOT NULL THEN coalesce(pressure, 0) END AS pressure
FROM readings
LEFT JOIN table_pressures USING (sensor_number)
