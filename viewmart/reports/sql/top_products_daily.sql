SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, product_id)::INT AS rank,
    product_id, url, count(*) AS views, count(DISTINCT device_id) AS devices
FROM ({{dated_facts}}) LEFT JOIN stored_products USING (product_id)
WHERE date IS NOT NULL AND product_id IS NOT NULL
GROUP BY date, product_id, url QUALIFY rank <= 10
