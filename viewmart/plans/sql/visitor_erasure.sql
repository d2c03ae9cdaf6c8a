WITH marked AS (
    SELECT * EXCLUDE (hour),
        coalesce(
            nullif(device_id, '') IN (SELECT device_id FROM erasure_requests)
            OR {{plain_address}} IN (SELECT {{plain_address}} FROM erasure_requests),
            false
        ) AS goes
    FROM ({{dated_facts}})
)
SELECT * EXCLUDE (goes), bool_or(goes) OVER (PARTITION BY date) AS rewritten
FROM marked QUALIFY NOT goes
