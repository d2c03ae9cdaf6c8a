WITH batch AS (
    SELECT product_id, current_url AS url
    FROM (
        SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at))) AS week
        FROM event_archive WHERE collection = 'view_product_detail'
        QUALIFY row_number() OVER (PARTITION BY week, _id ORDER BY archive_id) = 1
    )
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY week DESC, time_stamp DESC NULLS LAST, archive_id DESC
    ) = 1
)
SELECT *, 'inserted' AS change FROM batch ANTI JOIN stored_products USING (product_id)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_products USING (product_id)
UNION ALL SELECT *, 'kept' FROM stored_products ANTI JOIN batch USING (product_id)
