-- What a consumer gets if it joins at a given time and starts from the last message of each subject.
WITH retained AS (
    SELECT *, coalesce(published_at >= TIMESTAMPTZ '2026-03-04 00:00:00+00', false) AS is_new
    FROM deliveries
    WHERE stream_name <> '' AND stream_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_name, stream_sequence ORDER BY delivery_id) = 1
)
SELECT stream_name, stream_sequence, delivery_id, subject, published_at, octet_length(body) AS size_bytes
FROM retained
QUALIFY is_new OR row_number() OVER (PARTITION BY stream_name, subject, is_new ORDER BY stream_sequence DESC) = 1
