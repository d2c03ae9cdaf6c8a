WITH catalogue AS (
    SELECT product_id, count(v.product_id) AS views, count(p.product_id) > 0 AS in_dimension
    FROM stored_views v FULL JOIN stored_products p USING (product_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS rank,
    sum(views) OVER ranked / nullif(sum(views) OVER (), 0) AS running_share
FROM catalogue WINDOW ranked AS (ORDER BY views DESC, product_id)
