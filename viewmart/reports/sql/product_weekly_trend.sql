WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week_start, product_id, count(*) AS n
    FROM ({{dated_facts}}) WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT week_start, product_id,
        coalesce(this.n, 0) AS views, coalesce(last.n, 0) AS previous_views
    FROM weekly this
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) last
    USING (week_start, product_id)
)
SELECT *, (views - previous_views) / nullif(previous_views, 0) AS growth,
    rank() OVER (PARTITION BY week_start ORDER BY views - previous_views DESC)::INT AS gain_rank
FROM paired WHERE week_start IN (SELECT week_start FROM weekly)
