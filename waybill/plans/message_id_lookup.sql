-- The message ids of the hundred latest dead letters, each with its stored events.
WITH latest AS (
    SELECT DISTINCT letter_id, document FROM dead_letters ORDER BY letter_id DESC LIMIT 100
), asked AS (
    SELECT DISTINCT json_extract_string(document, '$.message_id') AS message_id
    FROM (SELECT CASE WHEN json_valid(document) THEN document END AS document FROM latest)
    WHERE json_type(document, '$.message_id') = 'VARCHAR'
)
SELECT message_id, count(stream_name) AS events, min(stored_at_ns) AS first_stored_at_ns
FROM asked LEFT JOIN stored_events USING (message_id)
GROUP BY message_id
