WITH seconds AS (
    SELECT
        topic,
        date_trunc('second', msg_ts AT TIME ZONE 'UTC') AS moment,
        count(*) AS rate,
        coalesce(sum(octet_length(payload)), 0) AS bytes
    FROM (SELECT DISTINCT topic, partition_id, msg_offset, msg_ts, payload FROM kafka_records)
    WHERE msg_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    topic,
    moment::DATE AS msg_day,
    sum(rate)::BIGINT AS messages,
    sum(rate) / 86400 AS mean_rate,
    max(rate) AS peak_rate,
    first(moment ORDER BY rate DESC, moment) AT TIME ZONE 'UTC' AS peak_second,
    max(bytes)::BIGINT AS peak_bytes,
    count(*) FILTER (rate >= 100) AS busy_seconds,
    if(max(rate) >= 100, 'cluster', 'scheduled') AS backend
FROM seconds
GROUP BY topic, msg_day
