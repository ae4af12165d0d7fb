WITH instants AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY sensor_id, ms ORDER BY reading_id DESC) = 1
)
SELECT reading_id, sensor_id, epoch_ms(ms) AS reading_timestamp,
    reading_value - lag(reading_value) OVER w AS rise, ms - lag(ms) OVER w AS elapsed_ms
FROM instants
WINDOW w AS (PARTITION BY sensor_id ORDER BY ms)
QUALIFY rise >= 8 AND elapsed_ms <= 3600000
