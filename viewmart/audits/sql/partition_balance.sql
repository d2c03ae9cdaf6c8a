WITH keys AS (SELECT topic, partition, key, count(*) AS n FROM topic_messages GROUP BY ALL)
SELECT topic, partition, sum(n)::BIGINT AS messages,
    decode(first(key ORDER BY n DESC, key) FILTER (key IS NOT NULL)) AS top_key,
    coalesce(max(n) FILTER (key IS NOT NULL), 0) AS top_key_messages,
    sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS share
FROM keys GROUP BY topic, partition
