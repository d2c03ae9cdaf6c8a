WITH commits AS (
    SELECT DISTINCT *, (
        SELECT max("offset") + 1 FROM topic_messages m
        WHERE m.topic = c.topic AND m.partition = c.partition AND m.timestamp <= c.committed_at
    ) AS log_end
    FROM consumer_commits c
)
SELECT group_id, topic, partition, make_timestamp(epoch_us(committed_at))::DATE AS date,
    count(*) AS commits, greatest(max(log_end - next_offset), 0) AS max_lag
FROM commits WHERE log_end IS NOT NULL GROUP BY ALL
