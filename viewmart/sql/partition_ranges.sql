-- The first offset of each partition, and the one after its last.
SELECT topic, partition, min("offset") AS beginning, max("offset") + 1 AS ending
FROM topic_messages GROUP BY ALL
