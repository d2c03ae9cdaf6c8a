SELECT _id, partition, "offset", time_stamp, device_id, store_id, product_id, current_url,
    referrer_url, user_agent, {{option_text}} AS option,
    moment::DATE AS date, hour(moment)::INT AS hour, strftime(moment, '%a') AS day_of_week,
    CASE WHEN product_id IS NOT NULL THEN first_value(current_url) OVER (
        PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, partition DESC, "offset" DESC
    ) END AS url,
    {{referrer_domain}} AS domain_name,
    CASE WHEN user_agent IS NOT NULL THEN {{browser_label}} END AS browser,
    CASE WHEN user_agent IS NOT NULL THEN {{os_label}} END AS os
FROM (SELECT *, {{event_time}} AS moment FROM ({{kept_message_views}}))
