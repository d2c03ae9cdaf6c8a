SELECT moment::DATE AS date, count(*) AS views, count(DISTINCT hour(moment)) AS hours,
    count(DISTINCT product_id) AS products, count(DISTINCT referrer_url) AS referrers,
    count(DISTINCT user_agent) AS agents
FROM (SELECT *, {{event_time}} AS moment FROM ({{kept_archive_views}}))
GROUP BY ALL
