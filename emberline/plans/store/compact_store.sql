WITH entries AS (
    SELECT measurement, epoch_ms(ms)::DATE AS point_date, write_id, copies,
        CASE WHEN point_date >= DATE '2025-03-07' THEN copies
            ELSE (write_id = max(write_id) OVER competing)::INT END AS remaining
    FROM write_fields
    JOIN (SELECT write_id, count(*) AS copies FROM point_writes GROUP BY write_id) USING (write_id)
    WINDOW competing AS (PARTITION BY measurement, tags, ms, field_type, field_key)
)
SELECT measurement, point_date, sum(copies)::BIGINT AS entries_before,
    sum(remaining)::BIGINT AS entries_after,
    count(DISTINCT write_id) FILTER (remaining > 0) AS writes_after
FROM entries
GROUP BY measurement, point_date
