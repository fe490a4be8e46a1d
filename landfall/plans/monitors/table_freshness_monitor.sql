WITH heads AS (
    SELECT topic, partition_id, max(msg_offset) AS head_offset, max(msg_ts) AS newest_ts
    FROM kafka_records
    GROUP BY ALL
), fronts AS (
    SELECT
        stream_id,
        partition_id,
        head_offset,
        newest_ts,
        arg_max(txn_version, table_version) AS stored_offset,
        arg_max(committed_at, table_version) AS stored_at
    FROM stream_specs AS streams
    JOIN heads USING (topic)
    LEFT JOIN log_txns AS txns
        ON txns.sink_table = streams.sink_table AND app_id = consumer_group || '-' || partition_id
    GROUP BY ALL
)
SELECT
    *,
    greatest(head_offset, stored_offset) - stored_offset AS behind_offsets,
    if(newest_ts < stored_at, 0, (epoch_us(newest_ts) - epoch_us(stored_at)) // 1000000)
        AS behind_seconds
FROM fronts
