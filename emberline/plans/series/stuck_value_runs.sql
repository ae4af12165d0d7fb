WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ms, reading_id)
        - row_number() OVER (PARTITION BY sensor_id, reading_value ORDER BY ms, reading_id) AS run
    FROM usable
)
SELECT sensor_id, first(reading_id ORDER BY ms, reading_id) AS first_reading_id,
    epoch_ms(min(ms)) AS run_start, epoch_ms(max(ms)) AS run_end, reading_value AS stuck_value,
    count(*) AS readings
FROM numbered
GROUP BY sensor_id, reading_value, run
HAVING count(*) >= 5 AND max(ms) - min(ms) >= 3600000
