-- The first delivery of the newest message of every subject in every stream.
SELECT
    stream_name,
    subject,
    stream_sequence,
    delivery_id,
    published_at,
    sha256(body) AS body_sha256,
    stream_sequence = max(stream_sequence) OVER (PARTITION BY stream_name) AS last_in_stream
FROM deliveries
WHERE stream_name <> '' AND stream_sequence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stream_name, subject ORDER BY stream_sequence DESC, delivery_id) = 1
