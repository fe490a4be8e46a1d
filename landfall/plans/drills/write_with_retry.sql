WITH batch AS (
    SELECT DISTINCT partition_id, msg_offset, octet_length(payload) AS bytes
    FROM kafka_records
    WHERE topic = 'applogs' AND payload IS NOT NULL
)
SELECT
    scenario,
    attempts,
    backoff_ms::BIGINT AS backoff_ms,
    is_committed,
    if(is_committed, (SELECT count(*) FROM batch), 0) AS row_count,
    if(is_committed, (SELECT coalesce(sum(bytes), 0) FROM batch), 0)::BIGINT AS payload_bytes
FROM (
    VALUES
        ('clean', 1, 0, true),
        ('conflict_twice', 3, 100 + 200, true),
        ('conflict_always', 4, 100 + 200 + 400, false),
        ('fatal', 1, 0, false)
) AS scenarios (scenario, attempts, backoff_ms, is_committed)
