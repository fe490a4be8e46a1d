WITH states AS (
    SELECT *
    FROM log_files
    WHERE file_action IN ('add', 'remove')
    QUALIFY table_version = max(table_version) OVER (PARTITION BY sink_table, file_path)
), cutoffs AS (
    SELECT sink_table, max(committed_at) - INTERVAL 168 HOUR AS cutoff FROM log_files GROUP BY ALL
)
SELECT
    sink_table,
    file_path,
    CASE
        WHEN modified_at IS NULL THEN if(file_action = 'add', 'missing', NULL)
        WHEN file_action = 'remove' AND committed_at < cutoff THEN 'removed'
        WHEN file_action IS NULL AND modified_at < cutoff
            AND NOT regexp_matches(file_path, '(^|/)[_.]') THEN 'orphan'
    END AS finding,
    store_objects.size_bytes
FROM store_objects
FULL JOIN states USING (sink_table, file_path)
JOIN cutoffs USING (sink_table)
WHERE finding IS NOT NULL
