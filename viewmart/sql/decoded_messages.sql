-- Every message with the 21 event fields of its payload.
SELECT partition, "offset", timestamp,
    doc ->> '$._id' AS _id,
    CASE WHEN json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.time_stamp' AS BIGINT) END AS time_stamp,
    doc ->> '$.ip' AS ip,
    doc ->> '$.user_agent' AS user_agent,
    doc ->> '$.resolution' AS resolution,
    doc ->> '$.user_id_db' AS user_id_db,
    doc ->> '$.device_id' AS device_id,
    doc ->> '$.api_version' AS api_version,
    doc ->> '$.store_id' AS store_id,
    doc ->> '$.local_time' AS local_time,
    doc ->> '$.show_recommendation' AS show_recommendation,
    doc ->> '$.current_url' AS current_url,
    doc ->> '$.referrer_url' AS referrer_url,
    doc ->> '$.email_address' AS email_address,
    CASE WHEN json_type(doc, '$.recommendation') = 'BOOLEAN'
        THEN (doc ->> '$.recommendation') = 'true' END AS recommendation,
    CASE WHEN json_type(doc, '$.utm_source') = 'BOOLEAN'
        THEN (doc ->> '$.utm_source') = 'true' END AS utm_source,
    CASE WHEN json_type(doc, '$.utm_medium') = 'BOOLEAN'
        THEN (doc ->> '$.utm_medium') = 'true' END AS utm_medium,
    doc ->> '$.collection' AS collection,
    doc ->> '$.product_id' AS product_id,
    CASE WHEN json_type(doc, '$.option') = 'ARRAY' THEN from_json(
        doc -> '$.option',
        '[{"option_label": "TEXT", "option_id": "TEXT", "value_label": "TEXT", "value_id": "TEXT"}]'
    ) END AS option,
    doc ->> '$.id' AS id
FROM ({{payloads}})
