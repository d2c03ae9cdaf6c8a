WITH quarantined AS MATERIALIZED (
    SELECT partition, "offset",
        CASE
            WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN (doc ->> '$.collection') IS NULL THEN 'no_collection'
        END AS reason,
        list_filter(
            CASE WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [] END,
            lambda element: json_type(element) = 'OBJECT'
        ) AS objects
    FROM ({{payloads}}) WHERE reason IS NOT NULL
), added AS (
    SELECT partition, "offset", place, event ->> '$._id' AS id
    FROM (SELECT *, unnest(objects) AS event, unnest(range(len(objects))) AS place FROM quarantined)
    WHERE (event ->> '$.collection') = 'view_product_detail'
        AND NOT EXISTS (
            FROM ({{streamed_views}}) WHERE _id IS NOT DISTINCT FROM (event ->> '$._id')
        )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY partition, "offset", place) = 1
)
SELECT partition, "offset", reason, len(objects) AS events, coalesce(ids, []) AS added_ids,
    events > 0 AS released
FROM quarantined
LEFT JOIN (SELECT partition, "offset", list(id ORDER BY place) AS ids FROM added GROUP BY ALL)
    USING (partition, "offset")
