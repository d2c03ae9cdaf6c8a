SELECT product_id, current_url AS url FROM ({{kept_message_views}}) WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, partition DESC, "offset" DESC
) = 1
