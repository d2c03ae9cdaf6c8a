WITH days AS (
    SELECT DISTINCT device_id, date, min(date) OVER (PARTITION BY device_id) AS first_date
    FROM ({{dated_facts}}) WHERE device_id IS NOT NULL AND date IS NOT NULL
)
SELECT d.date,
    count(DISTINCT device_id) FILTER (seen.date = d.date) AS devices_1d,
    count(DISTINCT device_id) FILTER (d.date - seen.date < 7) AS devices_7d,
    count(DISTINCT device_id) AS devices_28d,
    count(DISTINCT device_id) FILTER (first_date = d.date) AS new_devices
FROM (SELECT DISTINCT date FROM days) d JOIN days seen ON d.date - seen.date BETWEEN 0 AND 27
GROUP BY ALL
