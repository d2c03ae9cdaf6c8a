SELECT member.key AS field,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    member.key IN (
        '_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id',
        'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url',
        'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium', 'collection',
        'product_id', 'option', 'id'
    ) AS in_schema
FROM (SELECT timestamp, doc FROM ({{payloads}}) WHERE json_type(doc) = 'OBJECT'),
    json_each(doc) AS member
GROUP BY ALL
