-- The file of each distinct spool file, snapshot and package file, or why it cannot have one.
WITH named AS (
    SELECT ['spool', node, file_name] AS steps, octet_length(encode(content)) AS size_bytes FROM spool_files
    UNION
    SELECT ['metrics', snapshot_id || '.json'], octet_length(encode(document)) FROM metric_snapshots
    UNION
    SELECT ['packages', package_id] || string_split(path, '/'), octet_length(content) FROM package_files
), judged AS (
    SELECT steps, size_bytes, CASE
        WHEN size_bytes IS NULL THEN 'no_content'
        WHEN true IN [regexp_matches(step, '^\.{0,2}$|[^A-Za-z0-9._-]|.{201}') FOR step IN steps] THEN 'unsafe_name'
    END AS fault
    FROM named
), folders AS (
    SELECT unnest([steps[:depth] FOR depth IN range(1, len(steps))]) AS steps FROM judged WHERE fault IS NULL
)
SELECT
    array_to_string(steps, '/') AS path,
    size_bytes,
    coalesce(fault, CASE WHEN steps IN (SELECT steps FROM folders) THEN 'is_a_folder' END) AS skipped
FROM judged
