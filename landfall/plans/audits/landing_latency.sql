WITH latencies AS (
    SELECT
        stream_id,
        (msg_ts AT TIME ZONE 'UTC')::DATE AS msg_day,
        floor((epoch_us(min(committed_at)) - epoch_us(msg_ts)) / 1000)::BIGINT AS latency
    FROM stream_specs AS streams
    JOIN kafka_records USING (topic)
    JOIN log_txns AS txns
        ON txns.sink_table = streams.sink_table
        AND app_id = consumer_group || '-' || partition_id
        AND txn_version >= msg_offset
    WHERE msg_ts IS NOT NULL
    GROUP BY stream_id, partition_id, msg_offset, msg_ts
), days AS (
    SELECT stream_id, msg_day, count(*) AS messages, list(latency ORDER BY latency) AS sorted
    FROM latencies
    GROUP BY ALL
)
SELECT
    stream_id,
    msg_day,
    messages,
    sorted[(messages * 50 + 99) // 100] AS p50_ms,
    sorted[(messages * 95 + 99) // 100] AS p95_ms,
    sorted[(messages * 99 + 99) // 100] AS p99_ms,
    sorted[messages] AS max_ms
FROM days
