SELECT date, product_id, count(*) AS views, count(DISTINCT device_id) AS devices,
    max(max(inserted_at)) OVER (PARTITION BY date) >= TIMESTAMPTZ '2024-02-05 00:00:00+00'
        AS refreshed
FROM ({{dated_facts}}) WHERE date IS NOT NULL AND product_id IS NOT NULL
GROUP BY date, product_id
