WITH compared AS (
    SELECT
        stream_id,
        commit_id,
        partition_id,
        next_offset,
        commits.committed_at,
        max(txn_version) AS stored_offset
    FROM offset_commits AS commits
    JOIN stream_specs AS streams USING (consumer_group, topic)
    LEFT JOIN log_txns AS txns
        ON txns.sink_table = streams.sink_table
        AND app_id = consumer_group || '-' || partition_id
        AND txns.committed_at <= commits.committed_at
    GROUP BY ALL
)
SELECT *, next_offset - 1 - stored_offset AS exposed_offsets
FROM compared
WHERE exposed_offsets IS NULL OR exposed_offsets > 0
