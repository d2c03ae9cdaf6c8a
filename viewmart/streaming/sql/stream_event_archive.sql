SELECT make_timestamp(epoch_us(timestamp))::DATE AS date, collection, count(*) AS events,
    count(DISTINCT _id) AS ids, count(*) FILTER (len(option) > 0) AS with_options
FROM ({{decoded_messages}})
WHERE coalesce(
    _id, time_stamp::TEXT, ip, user_agent, resolution, user_id_db, device_id, api_version, store_id,
    local_time, show_recommendation, current_url, referrer_url, email_address, recommendation::TEXT,
    utm_source::TEXT, utm_medium::TEXT, collection, product_id, option::TEXT, id
) IS NOT NULL
GROUP BY ALL
