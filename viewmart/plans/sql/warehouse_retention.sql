WITH remaining AS (
    SELECT DISTINCT table_name, key FROM ({{fact_keys}})
    WHERE inserted_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
),
counts AS (
    SELECT table_name, count(s.key) AS rows_before, count(r.key) AS rows_after
    FROM ({{dimension_names}}) LEFT JOIN ({{dimension_keys}}) s USING (table_name)
    LEFT JOIN remaining r USING (table_name, key)
    GROUP BY ALL
    UNION ALL
    SELECT 'fact_views', count(*),
        count(*) FILTER (inserted_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00')
    FROM stored_views
)
SELECT table_name, rows_before, rows_before - rows_after AS deleted, rows_after FROM counts
