SELECT sensor_id, epoch_ms(ms)::DATE AS reading_date, count(*) AS received,
    count(DISTINCT reading_id) AS readings,
    count(DISTINCT reading_id) FILTER (reading_value IS NULL) AS null_values,
    count(DISTINCT reading_id) FILTER (NOT isfinite(reading_value)) AS non_finite,
    count(DISTINCT reading_id) FILTER (reading_guid IS NULL) AS missing_guids,
    count(DISTINCT reading_id) FILTER (isfinite(reading_value))
        - count(DISTINCT ms) FILTER (isfinite(reading_value)) AS overwritten,
    min(reading_value) FILTER (isfinite(reading_value)) AS min_value,
    max(reading_value) FILTER (isfinite(reading_value)) AS max_value
FROM readings
GROUP BY 1, 2
