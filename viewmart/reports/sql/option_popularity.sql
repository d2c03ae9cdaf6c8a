WITH lists AS (
    SELECT row_number() OVER () AS fact, product_id, try_cast(option AS JSON) AS doc
    FROM stored_views WHERE product_id IS NOT NULL
),
chosen AS (
    SELECT DISTINCT fact, product_id,
        element ->> '$.option_label' AS option_label, element ->> '$.value_label' AS value_label
    FROM (SELECT *, unnest(json_extract(doc, '$[*]')) AS element FROM lists)
    WHERE json_type(doc) = 'ARRAY'
)
SELECT product_id, option_label, value_label, count(*) AS views,
    count(*) / sum(count(*)) OVER (PARTITION BY product_id, option_label) AS share
FROM chosen WHERE option_label IS NOT NULL AND value_label IS NOT NULL
GROUP BY product_id, option_label, value_label
