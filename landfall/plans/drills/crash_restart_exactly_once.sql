SELECT
    topic,
    partition_id,
    count(payload) AS row_count,
    count(payload) AS distinct_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    topic || '-' || partition_id AS app_id,
    max(msg_offset) AS txn_version
FROM (SELECT DISTINCT topic, partition_id, msg_offset, payload FROM kafka_records)
GROUP BY topic, partition_id
