SELECT DISTINCT * EXCLUDE (hour) FROM ({{dated_facts}})
QUALIFY _id IS NULL OR row_number() OVER (
    PARTITION BY _id
    ORDER BY inserted_at, api_version, collection, current_url, device_id, email_address, ip,
        local_time, option, product_id, referrer_url, store_id, time_stamp, user_agent
) = 1
