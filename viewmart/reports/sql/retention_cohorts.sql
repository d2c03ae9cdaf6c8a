WITH weeks AS (
    SELECT DISTINCT device_id, date_trunc('week', date)::DATE AS week,
        min(week) OVER (PARTITION BY device_id) AS cohort_week
    FROM ({{dated_facts}}) WHERE device_id IS NOT NULL AND date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT device_id) AS cohort_devices FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS active_devices,
    cohort_devices, count(*) / cohort_devices AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_devices
