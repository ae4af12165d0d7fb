SELECT reading_id, sensor_id, epoch_ms(ms) AS reading_timestamp, reading_value,
    row_number() OVER (bucket ORDER BY ms, reading_id) = 1 AS is_first,
    row_number() OVER (bucket ORDER BY ms DESC, reading_id DESC) = 1 AS is_last,
    row_number() OVER (bucket ORDER BY reading_value, ms, reading_id) = 1 AS is_lowest,
    row_number() OVER (bucket ORDER BY reading_value DESC, ms, reading_id) = 1 AS is_highest
FROM usable
WINDOW bucket AS (PARTITION BY sensor_id, floor(ms / 21600000))
QUALIFY is_first OR is_last OR is_lowest OR is_highest
