WITH polls AS MATERIALIZED (
    SELECT fetched_at AT TIME ZONE 'UTC' AS polled_at, payload,
        CASE WHEN json_valid(payload) THEN IF(json_type(payload) = 'OBJECT', payload, NULL) END AS response,
        coalesce(json_array_length(response, '$.states'), 0) AS vectors
    FROM api_snapshots
)
SELECT date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
    count(DISTINCT minute(polled_at)) AS covered_minutes, count(*) - count(response) AS malformed_polls,
    count(response) FILTER (vectors = 0) AS empty_polls, count(*) - count(DISTINCT payload) AS repeated_polls,
    sum(vectors)::BIGINT AS state_vectors,
    max(floor(epoch(polled_at)) - (response ->> 'time')::DOUBLE) AS max_payload_age_s
FROM polls
GROUP BY hour_start
