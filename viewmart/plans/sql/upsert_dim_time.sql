WITH batch AS (
    SELECT DISTINCT moment::DATE AS date, hour(moment)::INT AS hour,
        strftime(moment, '%a') AS day_of_week
    FROM (SELECT {{event_time}} AS moment FROM ({{kept_archive_views}}))
    WHERE moment IS NOT NULL
)
SELECT *, 'inserted' AS change FROM batch ANTI JOIN stored_hours USING (date, hour)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_hours USING (date, hour)
UNION ALL SELECT *, 'kept' FROM stored_hours ANTI JOIN batch USING (date, hour)
