WITH hours AS (
    SELECT DISTINCT
        topic,
        partition_id,
        date_trunc('hour', msg_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
        max(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY hour_start) + 1
            AS end_offset
    FROM kafka_records
    WHERE msg_ts IS NOT NULL
), grid AS (
    SELECT * FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits) JOIN hours USING (topic)
)
SELECT
    grid.*,
    arg_max(next_offset, commit_id) AS committed_offset,
    arg_max(committed_at, commit_id) AS last_commit_at,
    arg_max(greatest(end_offset - next_offset, 0), commit_id) AS offset_lag
FROM grid
LEFT JOIN offset_commits AS commits
    ON commits.consumer_group = grid.consumer_group
    AND commits.topic = grid.topic
    AND commits.partition_id = grid.partition_id
    AND committed_at < hour_start + INTERVAL 1 HOUR
GROUP BY ALL
