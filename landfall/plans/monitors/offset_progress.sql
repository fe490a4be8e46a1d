SELECT
    topic,
    partition_id,
    min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset,
    first(msg_ts ORDER BY msg_offset DESC) AS last_ts,
    first(payload IS NULL ORDER BY msg_offset DESC) AS ends_in_tombstone
FROM kafka_records
GROUP BY ALL
