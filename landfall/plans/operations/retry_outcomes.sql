WITH errors AS (
    SELECT DISTINCT
        ingest_errors.*,
        greatest(coalesce(max_retries, 3), 0) AS budget,
        CASE
            WHEN error_kind LIKE 'serialization.%'
                OR error_kind IN ('kafka.message_parsing', 'delta.schema_conversion') THEN 'skipped'
            WHEN error_kind LIKE 'config.%' THEN 'fatal'
            ELSE 'retry'
        END AS class,
        CASE
            WHEN error_kind LIKE 'kafka.%' THEN 1000
            WHEN error_kind LIKE 'delta.%' THEN 2000
            ELSE 5000
        END AS delay
    FROM ingest_errors
    LEFT JOIN stream_specs USING (stream_id)
), numbered AS (
    SELECT *, row_number() OVER in_order AS place
    FROM errors
    WINDOW in_order AS (
        PARTITION BY stream_id, run_id, batch_no, class ORDER BY occurred_at, error_id
    )
)
SELECT
    stream_id,
    run_id,
    batch_no,
    count(*) FILTER (class = 'skipped') AS skipped_errors,
    count(*) FILTER (class = 'fatal') AS fatal_errors,
    count(*) FILTER (class = 'retry') AS retry_errors,
    budget,
    sum(if(class = 'retry' AND place <= budget, delay, 0))::BIGINT AS wait_ms,
    CASE
        WHEN fatal_errors > 0 THEN 'fatal'
        WHEN retry_errors > budget THEN 'exhausted'
        ELSE 'within_budget'
    END AS verdict
FROM numbered
GROUP BY stream_id, run_id, batch_no, budget
