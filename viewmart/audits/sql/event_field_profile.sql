WITH cells AS (
    SELECT field, text,
        CASE
            WHEN field = 'option' THEN json_array_length(try_cast(text AS JSON))::INT
            WHEN field NOT IN ('time_stamp', 'recommendation', 'utm_source', 'utm_medium')
                THEN length(text)::INT
        END AS size
    FROM (
        SELECT COLUMNS(* EXCLUDE (archive_id, received_at, option))::TEXT,
            to_json(option)::TEXT AS option
        FROM event_archive
    ) UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(*)))
)
SELECT field, count(*) - count(text) AS nulls, count(*) FILTER (size = 0) AS empties,
    count(DISTINCT text) AS distinct_values, max(size) AS max_length
FROM cells GROUP BY ALL
