SELECT measurement, tags, field_type, field_key, tier,
    date_trunc(tier, epoch_ms(ms))::TIMESTAMP AS bucket_start, count(*) AS points,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    arg_max(value, ms) AS latest_value
FROM (
    SELECT *, coalesce(float_value, int_value::DOUBLE) AS value, unnest(['hour', 'day']) AS tier
    FROM stored_fields
)
GROUP BY ALL
