WITH entries AS (
    SELECT *, regexp_extract(app_id, '-([0-9]{1,9})$', 1)::INT AS partition_id
    FROM log_txns
    WHERE regexp_matches(app_id, '-[0-9]{1,9}$')
), compared AS (
    SELECT *, txn_version <= max(txn_version) OVER earlier AS is_stale
    FROM entries
    WINDOW earlier AS (
        PARTITION BY sink_table, app_id ORDER BY table_version
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    sink_table,
    app_id,
    regexp_replace(app_id, '-[0-9]+$', '') AS writer,
    partition_id,
    max(table_version) AS last_version,
    arg_max(txn_version, table_version) AS stored_offset,
    arg_max(txn_version, table_version) + 1 AS resume_offset,
    max(txn_version) AS highest_offset,
    count(*) AS commits,
    count(*) FILTER (is_stale) AS stale_commits
FROM compared
GROUP BY sink_table, app_id, partition_id
