WITH states AS (
    SELECT *
    FROM log_files
    WHERE file_action IN ('add', 'remove')
    QUALIFY table_version = max(table_version) OVER (PARTITION BY sink_table, file_path)
)
SELECT
    sink_table,
    partition_dir,
    count(*) AS live_files,
    count(*) FILTER (size_bytes < 16384) AS small_files,
    count(*) - count(num_records) AS uncounted_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS live_bytes,
    coalesce(sum(num_records), 0)::BIGINT AS known_records,
    row_number() OVER (
        PARTITION BY sink_table ORDER BY small_files DESC, partition_dir NULLS FIRST
    )::INT AS urgency
FROM states
WHERE file_action = 'add'
GROUP BY sink_table, partition_dir
