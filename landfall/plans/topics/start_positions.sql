WITH commits AS (
    SELECT consumer_group, topic, partition_id, arg_max(next_offset, commit_id) AS committed
    FROM offset_commits
    GROUP BY ALL
), spans AS (
    SELECT topic, partition_id, min(msg_offset) AS low, max(msg_offset) + 1 AS high
    FROM kafka_records
    GROUP BY ALL
), starts AS (
    SELECT
        stream_id,
        topic,
        partition_id,
        CASE
            WHEN committed BETWEEN coalesce(low, 0) AND coalesce(high, 0) THEN 'committed'
            WHEN auto_offset_reset = 'latest' THEN 'latest'
            ELSE 'earliest'
        END AS basis,
        coalesce(CASE basis WHEN 'committed' THEN committed WHEN 'latest' THEN high ELSE low END, 0)
            AS start_offset
    FROM stream_specs
    JOIN topic_partitions USING (topic)
    LEFT JOIN commits USING (consumer_group, topic, partition_id)
    LEFT JOIN spans USING (topic, partition_id)
    WHERE partition_id IS NOT NULL
)
SELECT
    stream_id,
    partition_id,
    basis,
    start_offset,
    count(DISTINCT msg_offset) FILTER (msg_offset >= start_offset) AS pending
FROM starts
LEFT JOIN kafka_records USING (topic, partition_id)
GROUP BY ALL
