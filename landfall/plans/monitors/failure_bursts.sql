WITH marked AS (
    SELECT *, occurred_at > lag(occurred_at) OVER in_order + INTERVAL 5 MINUTE AS after_silence
    FROM (SELECT DISTINCT * FROM ingest_errors)
    WINDOW in_order AS (PARTITION BY stream_id ORDER BY occurred_at, error_id)
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_silence) OVER (PARTITION BY stream_id ORDER BY occurred_at)
            AS incident
    FROM marked
), counted AS (
    SELECT *, count(error_kind) OVER (PARTITION BY stream_id, incident, error_kind) AS of_kind
    FROM numbered
)
SELECT
    stream_id,
    min(occurred_at) AS started_at,
    max(occurred_at) AS ended_at,
    count(*) AS errors,
    count(DISTINCT run_id) AS runs,
    first(error_kind ORDER BY of_kind DESC, error_kind) AS main_kind
FROM counted
GROUP BY stream_id, incident
