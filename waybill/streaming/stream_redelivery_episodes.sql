-- Runs of a consumer's redeliveries with at most 120 seconds between neighbours.
WITH gaps AS (
    SELECT
        coalesce(consumer, '') AS consumer,
        received_at,
        num_delivered,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_order AS gap
    FROM deliveries
    WHERE num_delivered > 1
    WINDOW in_order AS (PARTITION BY coalesce(consumer, '') ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 120000000) OVER (PARTITION BY consumer ORDER BY received_at) AS episode
    FROM gaps
)
SELECT
    consumer,
    min(received_at) AS started_at,
    max(received_at) AS ended_at,
    count(*) AS redeliveries,
    max(num_delivered) AS max_attempt,
    count(*) FILTER (num_delivered > 5) AS exhausted
FROM numbered
GROUP BY consumer, episode
