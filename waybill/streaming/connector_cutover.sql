-- A delivered position is held live, and any other stored one is backfilled.
WITH offered AS (
    SELECT stream_name, stream_sequence, true AS is_live
    FROM deliveries
    WHERE stream_name <> '' AND stream_sequence IS NOT NULL
    UNION ALL
    SELECT stream_name, stream_sequence, false FROM stored_events
),
positions AS (
    SELECT stream_name, stream_sequence, bool_or(is_live) AS is_live FROM offered GROUP BY ALL
)
SELECT
    stream_name,
    min(stream_sequence) AS first_sequence,
    max(stream_sequence) AS last_sequence,
    count(*) FILTER (WHERE is_live) AS live,
    count(*) FILTER (WHERE NOT is_live) AS backfilled,
    CAST(0 AS BIGINT) AS missing
FROM positions
GROUP BY stream_name
