WITH contents AS (
    SELECT DISTINCT (device_id, {{event_time}}::DATE) AS basket, product_id FROM ({{device_views}})
),
total AS (SELECT count(DISTINCT basket) AS n, greatest(3, n / 5000) AS needed FROM contents),
twos AS (
    SELECT basket, [a.product_id, b.product_id] AS items
    FROM contents a JOIN contents b USING (basket) WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY items) >= (SELECT needed FROM total)
),
threes AS (
    SELECT basket, list_append(twos.items, product_id) AS longer
    FROM twos JOIN contents USING (basket) WHERE product_id > items[2]
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT needed FROM total)
),
fours AS (
    SELECT basket, list_append(longer, product_id) AS longest
    FROM threes JOIN contents USING (basket) WHERE product_id > longer[3]
    QUALIFY count(*) OVER (PARTITION BY longest) >= (SELECT needed FROM total)
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY items
