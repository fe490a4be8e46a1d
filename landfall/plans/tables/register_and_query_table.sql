SELECT
    transaction_date,
    currency,
    count(*) AS row_count,
    count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS messages,
    sum(strlen(payload))::BIGINT AS payload_bytes,
    min(kafka_timestamp) AS first_ts,
    max(kafka_timestamp) AS last_ts
FROM landed_rows
GROUP BY ALL
