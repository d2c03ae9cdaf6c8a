WITH RECURSIVE events AS (SELECT * FROM event_archive WHERE device_id <> ''),
marks AS (
    SELECT device_id, 'account' AS kind, user_id_db AS mark FROM events
    UNION
    SELECT device_id, 'address',
        translate(
            trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
    FROM events
),
links AS (
    SELECT DISTINCT a.device_id AS one, b.device_id AS other
    FROM marks a JOIN marks b USING (kind, mark) WHERE mark <> ''
),
connected AS (
    SELECT DISTINCT device_id, device_id AS member FROM events
    UNION
    SELECT device_id, other FROM connected JOIN links ON one = member
)
SELECT device_id, min(member) AS visitor_id, count(*) AS devices FROM connected GROUP BY ALL
