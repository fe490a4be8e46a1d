WITH RECURSIVE removals AS (
    SELECT
        adds.*,
        min(removes.table_version) AS removed_in,
        arg_min(removes.data_change, removes.table_version) AS is_deleted
    FROM log_files AS adds
    LEFT JOIN log_files AS removes
        ON removes.sink_table = adds.sink_table
        AND removes.file_path = adds.file_path
        AND removes.file_action = 'remove'
        AND removes.table_version > adds.table_version
    WHERE adds.file_action = 'add'
    GROUP BY ALL
), steps AS (
    SELECT removals.*, min(heirs.file_path) FILTER (NOT is_deleted) AS heir
    FROM removals
    LEFT JOIN log_files AS heirs
        ON heirs.sink_table = removals.sink_table
        AND heirs.table_version = removed_in
        AND heirs.partition_dir IS NOT DISTINCT FROM removals.partition_dir
        AND heirs.file_action = 'add'
        AND NOT heirs.data_change
    GROUP BY ALL
), walks AS (
    SELECT table_version AS first_version, file_path AS first_path, 0 AS rewrites, *
    FROM steps
    WHERE data_change
    UNION ALL
    SELECT first_version, first_path, rewrites + 1, steps.*
    FROM walks
    JOIN steps
        ON steps.sink_table = walks.sink_table
        AND steps.table_version = walks.removed_in
        AND steps.file_path = walks.heir
)
SELECT
    sink_table,
    first_version AS table_version,
    first_path AS file_path,
    walks.file_path AS final_path,
    rewrites,
    CASE WHEN removed_in IS NULL THEN 'live' WHEN is_deleted THEN 'deleted' ELSE 'lost' END AS fate
FROM walks
WHERE heir IS NULL
