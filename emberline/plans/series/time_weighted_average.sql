WITH holds AS (
    SELECT sensor_id, ms, arg_max(reading_value, reading_id) AS value,
        least(lead(ms) OVER (PARTITION BY sensor_id ORDER BY ms), ms + 7200000) AS until_ms
    FROM usable
    GROUP BY sensor_id, ms
),
pieces AS (
    SELECT *, least(until_ms, hour_ms + 3600000) - greatest(ms, hour_ms) AS held_ms
    FROM (
        SELECT *, unnest(range(floor(ms / 3600000)::BIGINT * 3600000, until_ms, 3600000)) AS hour_ms
        FROM holds
    )
)
SELECT sensor_id, epoch_ms(hour_ms) AS hour_start, sum(held_ms)::BIGINT AS covered_ms,
    sum(value * held_ms) / sum(held_ms) AS weighted_mean
FROM pieces
GROUP BY 1, 2
