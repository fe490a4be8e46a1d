WITH commits AS (
    SELECT consumer_group, topic, partition_id, arg_max(next_offset, commit_id) AS committed
    FROM offset_commits
    GROUP BY ALL
)
SELECT
    consumer_group,
    topic,
    partition_id,
    max(msg_offset) + 1 AS end_offset,
    committed AS committed_offset,
    greatest(max(msg_offset) + 1 - coalesce(committed, min(msg_offset)), 0) AS offset_lag,
    count(DISTINCT msg_offset) FILTER (msg_offset >= coalesce(committed, msg_offset))
        AS unread_messages,
    min(msg_ts) FILTER (msg_offset >= coalesce(committed, msg_offset)) AS oldest_unread_ts
FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
JOIN kafka_records USING (topic)
LEFT JOIN commits USING (consumer_group, topic, partition_id)
GROUP BY consumer_group, topic, partition_id, committed
