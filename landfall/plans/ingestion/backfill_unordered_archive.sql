SELECT DISTINCT
    topic,
    partition_id,
    msg_offset,
    msg_ts,
    payload,
    CASE
        WHEN msg_ts >= TIMESTAMPTZ '2025-03-12 00:00:00+00' THEN 1
        WHEN msg_ts >= TIMESTAMPTZ '2025-03-07 00:00:00+00' THEN 2
        ELSE 3
    END AS run_no
FROM kafka_records
WHERE payload IS NOT NULL
