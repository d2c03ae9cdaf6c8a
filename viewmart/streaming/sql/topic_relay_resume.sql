WITH spans AS (
    SELECT topic, partition, ending AS next_offset,
        CASE WHEN committed BETWEEN beginning AND ending THEN committed ELSE ending END
            AS start_offset
    FROM ({{partition_ranges}})
    LEFT JOIN (SELECT * FROM ({{saved_positions}}) WHERE group_id = 'bridge-consumer-group')
    USING (topic, partition)
)
SELECT topic, partition, start_offset,
    count(*) FILTER ("offset" >= start_offset AND doc IS NOT NULL) AS forwarded,
    count(*) FILTER ("offset" >= start_offset AND doc IS NULL) AS skipped,
    next_offset
FROM spans JOIN ({{payloads}}) USING (topic, partition)
GROUP BY ALL
