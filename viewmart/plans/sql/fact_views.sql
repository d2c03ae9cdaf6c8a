SELECT _id, api_version, collection, current_url, device_id, email_address, ip, local_time,
    {{option_text}} AS option,
    product_id, referrer_url, store_id, time_stamp, user_agent, partition, "offset"
FROM ({{kept_message_views}})
