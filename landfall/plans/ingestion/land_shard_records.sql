SELECT
    shard_stream AS stream_topic,
    shard_id AS stream_partition,
    sequence_number AS stream_offset,
    arrived_at AS message_timestamp,
    payload AS message_payload,
    row_number() OVER newest_first = 1 AS is_checkpoint
FROM (SELECT DISTINCT * FROM shard_records)
WINDOW newest_first AS (
    PARTITION BY shard_stream, shard_id ORDER BY length(sequence_number) DESC, sequence_number DESC
)
