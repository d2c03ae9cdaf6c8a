SELECT partition, "offset",
    CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN collection IS NULL THEN 'no_collection'
        WHEN collection <> 'view_product_detail' THEN 'other_collection'
        WHEN row_number() OVER (PARTITION BY collection, _id ORDER BY partition, "offset") > 1
            THEN 'duplicate_id'
    END AS reason,
    coalesce(octet_length(value), 0) AS payload_bytes
FROM ({{payloads}}) JOIN ({{decoded_messages}}) USING (partition, "offset")
QUALIFY reason IS NOT NULL
