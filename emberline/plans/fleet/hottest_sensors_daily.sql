WITH peaks AS (
    SELECT sensor_number, epoch_ms(ms)::DATE AS reading_date, reading_value, ms
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY sensor_number, reading_date ORDER BY reading_value DESC, ms) = 1
)
SELECT managed_by, reading_date,
    row_number() OVER (
        PARTITION BY managed_by, reading_date ORDER BY reading_value DESC, sensor_id
    )::INTEGER AS heat_rank,
    sensor_id, reading_value AS peak_value, epoch_ms(ms) AS peak_time
FROM peaks
JOIN sensor_info ON sensor_id = sensor_number
QUALIFY heat_rank <= 10
