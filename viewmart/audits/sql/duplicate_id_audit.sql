SELECT _id, count(*) AS deliveries,
    count(DISTINCT (
        time_stamp, ip, user_agent, resolution, user_id_db, device_id, api_version, store_id,
        local_time, show_recommendation, current_url, referrer_url, email_address, recommendation,
        utm_source, utm_medium, product_id, option, id
    )) AS versions,
    count(DISTINCT floor(epoch_us(received_at) / 30000000)) AS batches,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM event_archive WHERE collection = 'view_product_detail' AND _id IS NOT NULL
GROUP BY _id HAVING deliveries > 1
