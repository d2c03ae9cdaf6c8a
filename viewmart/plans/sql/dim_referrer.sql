SELECT DISTINCT referrer_url, {{referrer_domain}} AS domain_name
FROM ({{kept_message_views}}) WHERE referrer_url IS NOT NULL
