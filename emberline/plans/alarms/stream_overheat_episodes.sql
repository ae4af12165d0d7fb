WITH numbered AS (
    SELECT *, row_number() OVER w AS place,
        count(*) FILTER (reading_value < 45) OVER w - (reading_value < 45)::INT AS stretch
    FROM usable
    WINDOW w AS (PARTITION BY sensor_id ORDER BY ms, reading_id)
),
in_episode AS (
    SELECT * FROM numbered
    QUALIFY max(reading_value) OVER (PARTITION BY sensor_id, stretch ORDER BY place) >= 50
)
SELECT sensor_id, arg_min(reading_id, place) AS first_reading_id, epoch_ms(min(ms)) AS opened_at,
    epoch_ms(max(ms) FILTER (reading_value < 45)) AS closed_at,
    count(*) FILTER (reading_value >= 45) AS readings, max(reading_value) AS peak_value
FROM in_episode
GROUP BY sensor_id, stretch
