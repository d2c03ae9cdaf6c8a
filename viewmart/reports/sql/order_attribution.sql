WITH events AS MATERIALIZED ({{device_events}}),
touches AS (
    SELECT *, {{referrer_domain}} AS domain_name,
        regexp_extract(current_url, 'https?://([^/]+)', 1) AS own_domain
    FROM events WHERE domain_name <> '' AND own_domain <> '' AND domain_name <> own_domain
),
credited AS (
    SELECT first(t.domain_name ORDER BY t.time_stamp DESC, t.archive_id DESC) AS domain_name
    FROM (SELECT DISTINCT device_id, time_stamp FROM events WHERE collection = 'place_order') o
    LEFT JOIN touches t
        ON t.device_id = o.device_id AND o.time_stamp - t.time_stamp BETWEEN 0 AND 604800
    GROUP BY o.device_id, o.time_stamp
)
SELECT domain_name, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM credited GROUP BY domain_name
