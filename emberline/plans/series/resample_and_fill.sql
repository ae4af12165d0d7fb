WITH slots AS (
    SELECT sensor_id, floor(ms / 900000)::BIGINT AS slot, avg(reading_value) AS mean,
        count(*) AS readings
    FROM usable
    GROUP BY 1, 2
),
gaps AS (
    SELECT *, lead(slot) OVER w - slot AS steps, lead(mean) OVER w AS next_mean
    FROM slots
    WINDOW w AS (PARTITION BY sensor_id ORDER BY slot)
    QUALIFY steps <= 24
)
SELECT sensor_id, epoch_ms(slot * 900000) AS slot_start, mean AS temperature, readings
FROM slots
UNION ALL
SELECT sensor_id, epoch_ms((slot + step) * 900000), mean + (next_mean - mean) * step / steps, 0
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps)
