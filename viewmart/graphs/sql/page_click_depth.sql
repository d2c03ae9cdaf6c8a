WITH RECURSIVE clicks AS (
    SELECT DISTINCT collection,
        regexp_extract(nullif(referrer_url, ''), '^[^?#]*') AS source,
        regexp_extract(nullif(current_url, ''), '^[^?#]*') AS page
    FROM event_archive
),
reached(page, depth) USING KEY (page) AS (
    SELECT DISTINCT page, 0 FROM clicks WHERE collection = 'view_home' AND page IS NOT NULL
    UNION ALL
    SELECT DISTINCT clicks.page, reached.depth + 1
    FROM reached JOIN clicks ON clicks.source = reached.page
    WHERE clicks.page NOT IN (SELECT page FROM recurring.reached)
)
SELECT DISTINCT page, depth FROM clicks LEFT JOIN reached USING (page) WHERE page IS NOT NULL
