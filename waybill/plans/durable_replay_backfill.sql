-- Per stream, the retained messages that the outage replay selects, and how many of them are stored already.
WITH retained AS (
    SELECT
        stream_name,
        stream_sequence,
        regexp_full_match(subject, '(?s)(orders|payments)\..*|sensor\.[^.]*\.track\.[^.]*')
            AND published_at >= TIMESTAMPTZ '2026-03-02 09:00:00+00'
            AND published_at < TIMESTAMPTZ '2026-03-04 15:00:00+00' AS is_selected
    FROM deliveries
    WHERE stream_name <> '' AND stream_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stream_name, stream_sequence ORDER BY delivery_id) = 1
)
SELECT
    stream_name,
    count(*) AS retained,
    count(*) FILTER (is_selected) AS selected,
    count(*) FILTER (is_selected AND stored_at_ns IS NULL) AS written,
    count(stored_at_ns) FILTER (is_selected) AS duplicates,
    min(stream_sequence) FILTER (is_selected) AS first_sequence,
    max(stream_sequence) FILTER (is_selected) AS last_sequence
FROM retained LEFT JOIN stored_events USING (stream_name, stream_sequence)
GROUP BY stream_name
