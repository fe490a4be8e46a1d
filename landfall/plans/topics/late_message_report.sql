WITH fronts AS (
    SELECT
        topic,
        (msg_ts AT TIME ZONE 'UTC')::DATE AS msg_day,
        max(msg_ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS front,
        (epoch_us(front) - epoch_us(msg_ts)) // 1000 AS lateness
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts FROM kafka_records)
    WHERE msg_ts IS NOT NULL
)
SELECT
    topic,
    msg_day,
    count(*) AS messages,
    count(*) FILTER (lateness > 60000) AS over_minute,
    count(*) FILTER (lateness > 3600000) AS over_hour,
    count(*) FILTER ((front AT TIME ZONE 'UTC')::DATE > msg_day) AS after_day_end,
    max(lateness) AS max_lateness_ms
FROM fronts
GROUP BY ALL
