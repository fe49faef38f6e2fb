-- Whether each custody link points at the record before it, at another record of its stream, or at none.
WITH records AS (
    SELECT
        stream_name,
        stream_sequence,
        custody.record_hash AS own_hash,
        custody.previous_record_hash AS link,
        lag(stream_sequence) OVER in_order AS previous_sequence,
        lag(custody.record_hash) OVER in_order AS previous_hash
    FROM stored_events
    WHERE custody.record_hash IS NOT NULL
    WINDOW in_order AS (PARTITION BY stream_name ORDER BY stream_sequence)
)
SELECT
    stream_name,
    stream_sequence,
    previous_sequence,
    CASE
        WHEN link IS NULL THEN 'start'
        WHEN link = previous_hash THEN 'linked'
        WHEN EXISTS (
            SELECT 1 FROM records AS other WHERE other.stream_name = this.stream_name AND other.own_hash = this.link
        ) THEN 'misplaced'
        ELSE 'broken'
    END AS status
FROM records AS this
