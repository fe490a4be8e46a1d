WITH commits AS (
    SELECT consumer_group, topic, partition_id, arg_max(next_offset, commit_id) AS committed
    FROM offset_commits
    GROUP BY ALL
), waiting AS (
    SELECT *, row_number() OVER (PARTITION BY stream_id, partition_id ORDER BY msg_offset) AS turn
    FROM stream_specs
    JOIN (
        SELECT DISTINCT topic, partition_id, msg_offset, payload IS NULL AS is_tombstone
        FROM kafka_records
    ) USING (topic)
    LEFT JOIN commits USING (consumer_group, topic, partition_id)
    WHERE committed IS NULL OR msg_offset >= committed
)
SELECT
    stream_id,
    (row_number() OVER (PARTITION BY stream_id ORDER BY turn, partition_id))::INT AS poll_rank,
    partition_id,
    msg_offset,
    is_tombstone
FROM waiting
QUALIFY poll_rank <= coalesce(max_poll_records, 100)
