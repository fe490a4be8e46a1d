WITH commits AS (
    SELECT consumer_group, topic, partition_id, arg_max(next_offset, commit_id) AS committed
    FROM offset_commits
    GROUP BY ALL
), stored AS (
    SELECT sink_table, app_id, arg_max(txn_version, table_version) AS last_offset
    FROM log_txns
    GROUP BY ALL
)
SELECT DISTINCT
    stream_id,
    partition_id,
    msg_offset,
    msg_ts,
    payload,
    coalesce(msg_offset < committed, false) AS is_skipped
FROM stream_specs
JOIN kafka_records USING (topic)
LEFT JOIN stored
    ON stored.sink_table = stream_specs.sink_table AND app_id = consumer_group || '-' || partition_id
LEFT JOIN commits USING (consumer_group, topic, partition_id)
WHERE last_offset IS NULL OR msg_offset > last_offset
