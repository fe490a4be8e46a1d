SELECT
    topic,
    time_bucket(INTERVAL 5 MINUTE, msg_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS deliveries,
    count(DISTINCT (partition_id, msg_offset)) AS messages,
    count(DISTINCT (partition_id, msg_offset)) FILTER (payload IS NULL) AS tombstones,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS delivered_bytes
FROM kafka_records
WHERE msg_ts IS NOT NULL
GROUP BY ALL
