WITH runs AS (
    SELECT DISTINCT
        *,
        total_messages AS handled,
        total_messages IS NOT NULL AND batches_processed > 0 AS has_batches,
        total_messages IS NOT NULL AND duration_ms > 0 AS has_duration
    FROM runner_runs
), logged AS (
    SELECT run_id, count(DISTINCT error_id) AS errors FROM ingest_errors GROUP BY ALL
)
SELECT
    stream_id,
    backend,
    (started_at AT TIME ZONE 'UTC')::DATE AS run_day,
    count(*) AS runs,
    count(*) FILTER (outcome <> 'ok') AS failed_runs,
    count(*) - count(handled) AS silent_runs,
    coalesce(sum(handled), 0)::BIGINT AS total_messages,
    coalesce(sum(failed_messages), 0)::BIGINT AS failed_messages,
    coalesce(sum(bytes_processed), 0)::BIGINT AS bytes_processed,
    sum(handled) FILTER (has_batches) / sum(batches_processed) FILTER (has_batches)
        AS avg_batch_size,
    sum(handled) FILTER (has_duration) / sum(duration_ms) FILTER (has_duration) * 1000
        AS messages_per_second,
    coalesce(sum(errors), 0)::BIGINT AS logged_errors
FROM runs
LEFT JOIN logged USING (run_id)
GROUP BY ALL
