WITH readers AS (
    SELECT group_id, topic, partition, committed,
        CASE
            WHEN committed IS NULL THEN 'new'
            WHEN committed < beginning THEN 'lost'
            WHEN committed > ending THEN 'ahead'
            ELSE 'ok'
        END AS status,
        if(status = 'ok', committed, beginning) AS start_if_earliest,
        if(status = 'ok', committed, ending) AS start_if_latest
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id
        FROM ({{partition_ranges}})
    )
    LEFT JOIN ({{saved_positions}}) USING (group_id, topic, partition)
)
SELECT *,
    (
        SELECT count(*) FROM topic_messages m
        WHERE m.topic = r.topic AND m.partition = r.partition AND m."offset" >= r.start_if_earliest
    ) AS backlog,
    if(status = 'lost', start_if_earliest - committed, 0) AS lost_offsets
FROM readers r
