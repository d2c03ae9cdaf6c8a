WITH slots AS (
    SELECT day_of_week, unnest(range(24))::INT AS hour
    FROM (SELECT unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS day_of_week)
),
hours AS (
    SELECT strftime(date, '%a') AS day_of_week, date, hour, count(*) AS n
    FROM ({{dated_facts}}) GROUP BY ALL
)
SELECT day_of_week, hour, coalesce(sum(n), 0)::BIGINT AS views, count(n) AS active_dates,
    coalesce(max(n), 0) AS peak_views
FROM slots LEFT JOIN hours USING (day_of_week, hour) GROUP BY ALL
