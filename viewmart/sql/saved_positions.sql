-- The latest commit of each group in each partition.
SELECT group_id, topic, partition, next_offset AS committed FROM consumer_commits
QUALIFY row_number() OVER (
    PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, next_offset DESC
) = 1
