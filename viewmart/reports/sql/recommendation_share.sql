SELECT store_id, count(*) AS views,
    count(*) FILTER (lower(show_recommendation) = 'true') AS shown_views,
    count(*) FILTER (recommendation) AS recommended_views,
    avg(recommendation::INT) AS recommended_share
FROM ({{kept_archive_views}}) GROUP BY ALL
