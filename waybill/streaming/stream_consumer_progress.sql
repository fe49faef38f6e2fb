-- Each consumer's status once the whole stream has been read.
SELECT
    coalesce(consumer, '') AS consumer,
    count(*) AS deliveries,
    count(*) FILTER (num_delivered > 1) AS redeliveries,
    max(stream_sequence) AS highest_sequence,
    last(num_pending ORDER BY received_at, delivery_id) FILTER (num_pending IS NOT NULL) AS pending,
    max(num_pending) AS peak_pending,
    max(received_at) AS last_received_at
FROM deliveries
GROUP BY 1
