WITH queries AS (
    SELECT device_id,
        regexp_extract(split_part(current_url, '#', 1), '(?s)\?(.*)', 1) AS query,
        string_split(query, '&') AS pieces
    FROM stored_views
),
tags AS (
    SELECT device_id,
        nullif(list_filter(pieces, lambda p: starts_with(p, 'utm_source='))[1][12:], '') AS s,
        nullif(list_filter(pieces, lambda p: starts_with(p, 'utm_medium='))[1][12:], '') AS m
    FROM queries
)
SELECT translate(s, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS source,
    translate(m, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS medium,
    count(*) AS views, count(DISTINCT device_id) AS devices
FROM tags WHERE s IS NOT NULL OR m IS NOT NULL GROUP BY ALL
