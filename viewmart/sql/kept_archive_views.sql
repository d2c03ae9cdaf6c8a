-- The archive as one batch: the first product view of each _id.
SELECT * FROM event_archive WHERE collection = 'view_product_detail'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY archive_id) = 1
