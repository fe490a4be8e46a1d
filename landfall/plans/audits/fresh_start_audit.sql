WITH entries AS (
    SELECT *, regexp_extract(app_id, '-([0-9]{1,9})$', 1)::INT AS partition_id
    FROM log_txns
    WHERE regexp_matches(app_id, '-[0-9]{1,9}$')
), debuts AS (
    SELECT
        sink_table,
        app_id,
        partition_id,
        min(table_version) AS first_version,
        arg_min(txn_version, table_version) AS first_offset
    FROM entries
    GROUP BY ALL
), compared AS (
    SELECT debuts.*, max(txn_version) AS earlier_offset
    FROM debuts
    JOIN entries USING (sink_table, partition_id)
    WHERE table_version < first_version
    GROUP BY ALL
)
SELECT compared.*, count(*) FILTER (txn_version <= earlier_offset) AS repeated_commits
FROM compared
JOIN log_txns USING (sink_table, app_id)
WHERE earlier_offset >= first_offset
GROUP BY ALL
