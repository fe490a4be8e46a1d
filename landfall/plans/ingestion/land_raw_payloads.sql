SELECT DISTINCT
    topic AS stream_topic,
    partition_id::VARCHAR AS stream_partition,
    msg_offset::VARCHAR AS stream_offset,
    msg_ts AS message_timestamp,
    payload AS message_payload
FROM kafka_records
WHERE payload IS NOT NULL
