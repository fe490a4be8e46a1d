WITH errors AS (
    SELECT DISTINCT error_id, error_kind, coalesce(error_kind, '') AS kind FROM ingest_errors
)
SELECT
    error_id,
    error_kind,
    NOT (kind LIKE 'config.%' OR kind LIKE 'serialization.%') AS retryable,
    kind LIKE 'serialization.%' OR kind IN ('kafka.message_parsing', 'delta.schema_conversion')
        AS skip_message,
    CASE WHEN kind LIKE 'kafka.%' THEN 1000 WHEN kind LIKE 'delta.%' THEN 2000 ELSE 5000 END::BIGINT
        AS retry_delay_ms,
    CASE WHEN skip_message THEN 'skip' WHEN retryable THEN 'retry' ELSE 'fail' END AS handling
FROM errors
