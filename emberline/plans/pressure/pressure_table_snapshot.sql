SELECT sensor_number AS sensor_id, row_no, coalesce(t.pressure, 0) AS pressure,
    t.pressure IS NULL AS was_null, source_rows
FROM table_pressures t
