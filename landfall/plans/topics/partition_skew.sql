WITH messages AS (
    SELECT DISTINCT topic, partition_id, msg_offset, msg_key, payload FROM kafka_records
), loads AS (
    SELECT
        topic,
        partition_id,
        count(msg_offset) AS messages,
        count(msg_offset) FILTER (msg_key IS NULL) AS keyless,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM messages
    FULL JOIN topic_partitions USING (topic, partition_id)
    WHERE partition_id IS NOT NULL
    GROUP BY ALL
), top_keys AS (
    SELECT topic, partition_id, msg_key AS top_key, count(*) AS held
    FROM messages
    WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY held DESC, msg_key) = 1
)
SELECT
    loads.*,
    messages / nullif(avg(messages) OVER (PARTITION BY topic), 0) AS load_ratio,
    top_key,
    coalesce(held, 0) AS top_key_messages
FROM loads
LEFT JOIN top_keys USING (topic, partition_id)
