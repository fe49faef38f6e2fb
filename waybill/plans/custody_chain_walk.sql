-- Each record's origin, found by descending from the records without a parent.
WITH RECURSIVE records AS (
    SELECT stream_name, stream_sequence, custody.record_hash AS own_hash, custody.previous_record_hash AS link
    FROM stored_events
    WHERE custody.record_hash IS NOT NULL
),
parents AS (
    SELECT child.stream_name, child.stream_sequence, child.link, max(earlier.stream_sequence) AS parent
    FROM records AS child
    LEFT JOIN records AS earlier
        ON earlier.stream_name = child.stream_name
        AND earlier.own_hash = child.link
        AND earlier.stream_sequence < child.stream_sequence
    GROUP BY ALL
),
walks AS (
    SELECT stream_name, stream_sequence, stream_sequence AS origin_sequence, 0::BIGINT AS links, link IS NULL AS anchored
    FROM parents
    WHERE parent IS NULL
    UNION ALL
    SELECT parents.stream_name, parents.stream_sequence, origin_sequence, links + 1, anchored
    FROM walks JOIN parents ON parents.stream_name = walks.stream_name AND parents.parent = walks.stream_sequence
)
SELECT *, count(*) OVER (PARTITION BY stream_name, origin_sequence) AS chain_size
FROM walks
