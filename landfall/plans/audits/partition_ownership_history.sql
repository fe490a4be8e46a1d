WITH marked AS (
    SELECT
        *,
        next_offset < lag(next_offset) OVER in_order AS is_rewind,
        row_number() OVER in_order - row_number() OVER of_member AS tenure
    FROM offset_commits
    WINDOW
        in_order AS (PARTITION BY consumer_group, topic, partition_id ORDER BY commit_id),
        of_member AS (
            PARTITION BY consumer_group, topic, partition_id, member_id ORDER BY commit_id
        )
)
SELECT
    min(commit_id) AS first_commit_id,
    consumer_group,
    topic,
    partition_id,
    member_id,
    arg_min(committed_at, commit_id) AS started_at,
    arg_max(committed_at, commit_id) AS ended_at,
    arg_min(next_offset, commit_id) AS first_offset,
    arg_max(next_offset, commit_id) AS last_offset,
    count(*) AS commits,
    count(*) FILTER (is_rewind) AS rewinds
FROM marked
GROUP BY consumer_group, topic, partition_id, member_id, tenure
