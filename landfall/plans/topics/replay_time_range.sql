WITH bounds AS (
    SELECT
        topic,
        partition_id,
        min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '2025-03-08 00:00:00+00') AS low,
        min(msg_offset) FILTER (msg_ts >= TIMESTAMPTZ '2025-03-11 00:00:00+00') AS high
    FROM kafka_records
    GROUP BY ALL
)
SELECT DISTINCT
    topic,
    partition_id,
    msg_offset,
    msg_ts,
    payload,
    coalesce(msg_ts < TIMESTAMPTZ '2025-03-08 00:00:00+00', true) AS is_stray
FROM kafka_records
JOIN bounds USING (topic, partition_id)
WHERE msg_offset >= low AND (high IS NULL OR msg_offset < high)
