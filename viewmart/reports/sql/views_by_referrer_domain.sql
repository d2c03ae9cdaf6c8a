SELECT {{referrer_domain}} AS domain_name, count(*) AS views
FROM ({{kept_message_views}}) GROUP BY ALL
