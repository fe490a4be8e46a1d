WITH listed AS (
    SELECT
        topic,
        count(partition_id) AS known,
        count(partition_id) FILTER (leader IS NULL) AS offline
    FROM topic_partitions
    GROUP BY ALL
), held AS (
    SELECT
        topic,
        count(DISTINCT partition_id) AS active,
        count(DISTINCT (partition_id, msg_offset)) AS positions,
        max(msg_ts) AS newest_ts
    FROM kafka_records
    GROUP BY ALL
)
SELECT
    topic,
    CASE WHEN known IS NULL THEN 'not_found' WHEN known = 0 THEN 'no_partitions' ELSE 'healthy' END
        AS status,
    coalesce(known, 0) AS listed_partitions,
    coalesce(offline, 0) AS leaderless,
    coalesce(streams, 0) AS configured_streams,
    coalesce(active, 0) AS active_partitions,
    coalesce(positions, 0) AS messages,
    newest_ts
FROM listed
FULL JOIN held USING (topic)
FULL JOIN (SELECT topic, count(*) AS streams FROM stream_specs GROUP BY ALL) USING (topic)
