SELECT
    'kafka' AS source_kind,
    topic,
    partition_id::BIGINT AS partition_no,
    lpad(msg_offset::VARCHAR, 64, '0') AS position_text,
    msg_key,
    payload,
    msg_ts
FROM kafka_records
WHERE payload IS NOT NULL
UNION ALL
SELECT
    'kinesis',
    shard_stream,
    try_cast(regexp_extract(shard_id, '[0-9]+$') AS BIGINT),
    repeat('0', greatest(64 - length(sequence_number), 0)) || sequence_number,
    encode(partition_key),
    payload,
    arrived_at
FROM shard_records
