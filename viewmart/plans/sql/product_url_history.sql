WITH marked AS (
    SELECT product_id, store_id, received_at, archive_id,
        regexp_extract(current_url, '^[^?#]*') AS url,
        url IS DISTINCT FROM lag(url) OVER (
            PARTITION BY product_id, store_id ORDER BY received_at, archive_id
        ) AS moved
    FROM event_archive
    WHERE collection = 'view_product_detail'
        AND product_id IS NOT NULL AND store_id IS NOT NULL AND current_url IS NOT NULL
),
numbered AS (
    SELECT *, sum(moved::INT) OVER (
        PARTITION BY product_id, store_id ORDER BY received_at, archive_id
    )::INT AS version
    FROM marked
)
SELECT product_id, store_id, version, url, min(received_at) AS valid_from,
    lead(min(received_at)) OVER (PARTITION BY product_id, store_id ORDER BY version) AS valid_to,
    count(*) AS views
FROM numbered GROUP BY product_id, store_id, version, url
