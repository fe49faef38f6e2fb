-- Each consumer's deliveries in chunks of 64.
WITH numbered AS (
    SELECT
        coalesce(consumer, '') AS consumer,
        (row_number() OVER (PARTITION BY coalesce(consumer, '') ORDER BY delivery_id) - 1) // 64 AS chunk_no,
        delivery_id,
        octet_length(body) AS size
    FROM deliveries
)
SELECT
    consumer,
    chunk_no,
    count(*) AS messages,
    min(delivery_id) AS first_delivery_id,
    max(delivery_id) AS last_delivery_id,
    sum(size)::BIGINT AS body_bytes
FROM numbered
GROUP BY consumer, chunk_no
