WITH states AS (
    SELECT sensor_number, ms, present, pressure FROM deciding_changes
    UNION ALL
    SELECT sensor_number, NULL, true, pressure FROM table_pressures
),
turns AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY sensor_number ORDER BY ms NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
        OR pressure IS DISTINCT FROM lag(pressure) OVER w
)
SELECT sensor_number AS sensor_id, epoch_ms(ms) AS valid_from,
    epoch_ms(lead(ms) OVER (PARTITION BY sensor_number ORDER BY ms NULLS FIRST)) AS valid_to,
    pressure
FROM turns
QUALIFY present
