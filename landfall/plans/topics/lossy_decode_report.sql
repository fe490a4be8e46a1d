WITH messages AS (
    SELECT DISTINCT * FROM kafka_records
), fields AS (
    SELECT topic, 'key' AS field, msg_key AS bytes FROM messages
    UNION ALL
    SELECT topic, 'payload', payload FROM messages
    UNION ALL
    SELECT topic, 'header', (unnest(headers)).hdr_value FROM messages
)
SELECT
    topic,
    field,
    count(*) AS value_count,
    sum(octet_length(bytes))::BIGINT AS raw_bytes,
    count(*) FILTER (malformed) AS malformed_count,
    sum(if(malformed, octet_length(bytes), 0))::BIGINT AS malformed_bytes
FROM (SELECT *, try(decode(bytes)) IS NULL AS malformed FROM fields WHERE bytes IS NOT NULL)
GROUP BY ALL
