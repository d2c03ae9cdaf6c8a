SELECT DISTINCT moment::DATE AS date, hour(moment)::INT AS hour,
    strftime(moment, '%a') AS day_of_week
FROM (SELECT {{event_time}} AS moment FROM ({{kept_message_views}}))
WHERE moment IS NOT NULL
