SELECT
    topic,
    min(partition_id) AS first_partition,
    first(msg_offset ORDER BY partition_id, msg_offset) AS first_offset,
    count(*) AS copies,
    octet_length(payload) * (count(*) - 1) AS wasted_bytes,
    min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts
FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_key, payload, msg_ts FROM kafka_records)
WHERE payload IS NOT NULL
GROUP BY topic, msg_key, payload
HAVING count(*) > 1
