WITH held AS (
    SELECT
        kafka_topic,
        kafka_partition,
        kafka_offset,
        count(*) AS copies,
        lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset)
            AS previous
    FROM landed_rows
    GROUP BY kafka_topic, kafka_partition, kafka_offset
)
SELECT
    kafka_topic,
    kafka_partition,
    kafka_offset AS first_offset,
    kafka_offset AS last_offset,
    'duplicate' AS finding,
    copies - 1 AS affected
FROM held
WHERE copies > 1
UNION ALL
SELECT
    kafka_topic, kafka_partition, previous + 1, kafka_offset - 1, 'gap', kafka_offset - previous - 1
FROM held
WHERE kafka_offset > previous + 1
