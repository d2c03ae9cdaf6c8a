WITH RECURSIVE events AS MATERIALIZED ({{device_events}}),
parents AS (
    SELECT e.archive_id, first(p.archive_id ORDER BY p.time_stamp DESC, p.archive_id DESC) AS parent
    FROM events e JOIN events p ON p.device_id = e.device_id AND p.current_url = e.referrer_url
    WHERE e.referrer_url <> '' AND e.time_stamp - p.time_stamp <= 1800
        AND (p.time_stamp, p.archive_id) < (e.time_stamp, e.archive_id)
    GROUP BY ALL
),
chains AS (
    SELECT archive_id, archive_id AS origin_id, 0 AS hops, referrer_url AS origin_referrer
    FROM events ANTI JOIN parents USING (archive_id)
    UNION ALL
    SELECT p.archive_id, c.origin_id, c.hops + 1, c.origin_referrer
    FROM chains c JOIN parents p ON p.parent = c.archive_id
)
SELECT chains.* FROM chains JOIN events USING (archive_id) WHERE collection = 'view_product_detail'
