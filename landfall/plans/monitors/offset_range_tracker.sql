WITH marked AS (
    SELECT
        *,
        msg_offset - dense_rank() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS run
    FROM kafka_records
), runs AS (
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM marked
    GROUP BY topic, partition_id, run
)
SELECT *, lead(first_offset) OVER in_order - last_offset - 1 AS hole_after
FROM runs
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY first_offset)
