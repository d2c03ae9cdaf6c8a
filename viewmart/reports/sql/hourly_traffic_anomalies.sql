WITH facts AS (SELECT date, hour FROM ({{dated_facts}}) WHERE date IS NOT NULL),
hours AS (
    SELECT *, (SELECT count(*) FROM facts f WHERE f.date = h.date AND f.hour = h.hour) AS views
    FROM (SELECT date, unnest(range(24))::INT AS hour FROM (SELECT DISTINCT date FROM facts)) h
),
judged AS (
    SELECT h.date, h.hour, h.views, median(earlier.views)::BIGINT AS expected,
        greatest(mad(earlier.views), 1)::BIGINT AS spread
    FROM hours h
    JOIN hours earlier ON earlier.hour = h.hour AND h.date - earlier.date BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) = 7
)
SELECT *,
    CASE
        WHEN views - expected > 5 * spread THEN 'spike'
        WHEN expected - views > 5 * spread THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM judged
