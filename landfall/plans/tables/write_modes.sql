WITH offered AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, false AS is_new FROM landed_rows
    UNION ALL
    SELECT DISTINCT topic, partition_id, msg_offset, true
    FROM kafka_records
    WHERE topic = 'payments' AND payload IS NOT NULL AND msg_ts IS NOT NULL
)
SELECT
    write_mode,
    outcome,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    count(DISTINCT (kafka_topic, kafka_partition, kafka_offset))
        FILTER (is_new IS NOT NULL) AS distinct_messages
FROM (
    VALUES
        ('append', 'appended', true, true),
        ('overwrite', 'replaced', false, true),
        ('error_if_exists', 'refused', true, false),
        ('ignore', 'ignored', true, false)
) AS modes (write_mode, outcome, keeps_old, takes_new)
LEFT JOIN offered ON if(is_new, takes_new, keeps_old)
GROUP BY write_mode, outcome
