-- Loads of whole batches with at most an eighth of all deliveries, and what each does to each routed table.
WITH RECURSIVE batches AS (
    SELECT batch_id, sum(count(*)) OVER (ORDER BY batch_id) AS through FROM deliveries GROUP BY batch_id
), loads(load_no, before, through) AS (
    SELECT 0::BIGINT, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT load_no + 1, loads.through, coalesce(
        max(batches.through) FILTER (batches.through <= loads.through + (SELECT ceil(count(*) / 8) FROM deliveries)),
        min(batches.through)
    )
    FROM loads JOIN batches ON batches.through > loads.through
    GROUP BY load_no, loads.through
), constants AS (
    SELECT '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$' AS padding,
        '(?i),\s*[\]}]|nan|inf|e\+?[4-9]\d\d|\d{310}' AS not_strict
), rules AS (
    SELECT rule_id, settings, '(?s)' || array_to_string([
        CASE token WHEN '*' THEN '[^.]*' WHEN '>' THEN '.*' ELSE regexp_escape(token) END
        FOR token IN string_split(pattern, '.')
    ], '\.') AS shape
    FROM subject_rules WHERE rule_set = 'table_route'
), routed AS (
    SELECT deliveries.*, coalesce(
        (SELECT arg_min(settings, rule_id) FROM rules WHERE regexp_full_match(subject, shape)),
        '{"table": "events", "strategy": "stream_sequence"}'
    ) AS rule
    FROM deliveries
), headers AS (
    SELECT delivery_id, regexp_replace(header.name, padding, '', 'g') AS name, min(place) AS place,
        arg_max(header.value, place) AS value
    FROM (SELECT delivery_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS place FROM deliveries),
        constants
    WHERE header.value IS NOT NULL
    GROUP BY ALL
), message_ids AS (
    SELECT delivery_id, arg_min(value, preference) AS message_id
    FROM (
        SELECT delivery_id, arg_min(value, place) AS value,
            list_position(['bus-msg-id', 'bus-message-id', 'message-id'], lower(name)) AS preference
        FROM headers WHERE name ~ '[A-Za-z-]+'
        GROUP BY ALL
    )
    WHERE preference > 0 AND value <> ''
    GROUP BY delivery_id
), parsed AS (
    SELECT delivery_id, body, '$.' || (rule ->> 'payload_field') AS path,
        CASE WHEN json_valid(try(decode(body))) THEN try(decode(body)) END AS document
    FROM routed WHERE (rule ->> 'strategy') = 'payload_field'
), documents AS (
    -- DuckDB also takes trailing commas, numbers that are not finite, and repeated keys.
    SELECT delivery_id, path, CASE
        WHEN NOT regexp_matches(regexp_replace(document, '"(?:[^"\\]|\\.)*"', '', 'g'), not_strict)
            AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(document))
        THEN document
        ELSE json_object(
            '_relay', {'sha256': sha256(body), 'size_bytes': octet_length(body)},
            'payload', coalesce(try(decode(body)), to_base64(body))
        )
    END AS document
    FROM parsed, constants
), fields AS (
    SELECT delivery_id, CASE json_type(document, path)
        WHEN 'VARCHAR' THEN nullif(regexp_replace(document ->> path, padding, '', 'g'), '')
        WHEN 'BOOLEAN' THEN translate(document ->> path, 'tf', 'TF')
        WHEN 'OBJECT' THEN NULL
        WHEN 'ARRAY' THEN NULL
        ELSE document ->> path
    END AS field
    FROM documents, constants
), keyed AS (
    SELECT load_no, batch_id, rule ->> 'table' AS table_name, CASE rule ->> 'strategy'
        WHEN 'stream_sequence' THEN nullif(stream_name, '') || ':' || stream_sequence
        WHEN 'message_id' THEN message_id
        ELSE field
    END AS row_key
    FROM routed
    LEFT JOIN message_ids USING (delivery_id)
    LEFT JOIN fields USING (delivery_id)
    JOIN batches USING (batch_id)
    JOIN loads ON batches.through > loads.before AND batches.through <= loads.through
), placed AS (
    SELECT *, max(batch_id) OVER (PARTITION BY load_no) AS last_batch_id,
        load_no = min(load_no) OVER (PARTITION BY table_name, row_key) AS is_new
    FROM keyed
)
SELECT
    load_no,
    table_name,
    last_batch_id,
    count(DISTINCT row_key) FILTER (is_new) AS inserted,
    count(row_key) - inserted AS updated,
    count(*) - count(row_key) AS dead_lettered
FROM placed
GROUP BY load_no, table_name, last_batch_id
