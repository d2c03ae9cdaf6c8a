SELECT _id, time_stamp, store_id, device_id, product_id, date, hour, day_of_week, url, domain_name,
    browser, os
FROM ({{dated_facts}})
LEFT JOIN stored_hours USING (date, hour)
LEFT JOIN stored_products USING (product_id)
LEFT JOIN stored_referrers USING (referrer_url)
LEFT JOIN stored_agents USING (user_agent)
