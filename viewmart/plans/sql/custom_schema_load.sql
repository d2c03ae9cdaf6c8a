SELECT _id, time_stamp, product_id,
    doc ->> '$.utm_source' AS utm_source,
    doc ->> '$.utm_medium' AS utm_medium,
    CASE WHEN json_type(doc, '$.scroll_depth') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.scroll_depth' AS BIGINT) END AS scroll_depth,
    CASE WHEN json_type(doc, '$.consent.ads') = 'BOOLEAN'
        THEN (doc ->> '$.consent.ads') = 'true' END AS consent_ads,
    CASE WHEN json_type(doc, '$.consent.stats') = 'BOOLEAN'
        THEN (doc ->> '$.consent.stats') = 'true' END AS consent_stats
FROM ({{kept_message_views}}) JOIN ({{payloads}}) USING (partition, "offset")
UNION ALL BY NAME SELECT _id, time_stamp, product_id FROM stored_views
