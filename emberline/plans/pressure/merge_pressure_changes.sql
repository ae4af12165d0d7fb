SELECT sensor_number AS sensor_id, pressure, change_id, epoch_ms(ms) AS changed_at
FROM (
    SELECT * FROM deciding_changes
    UNION ALL BY NAME
    SELECT sensor_number, pressure, true AS present FROM table_pressures
)
QUALIFY row_number() OVER (PARTITION BY sensor_number ORDER BY ms DESC NULLS LAST) = 1 AND present
