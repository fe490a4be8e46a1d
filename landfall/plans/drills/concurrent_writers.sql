SELECT
    topic,
    partition_id,
    if(partition_id % 2 = 0, 'even', 'odd') AS writer,
    count(*) AS row_count,
    count(*) AS distinct_offsets,
    max(msg_offset) AS last_offset,
    sum(octet_length(payload))::BIGINT AS payload_bytes
FROM (SELECT DISTINCT topic, partition_id, msg_offset, payload FROM kafka_records)
WHERE payload IS NOT NULL
GROUP BY topic, partition_id
