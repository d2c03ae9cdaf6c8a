SELECT partition,
    lag("offset") OVER (PARTITION BY partition ORDER BY "offset") + 1 AS first_missing,
    "offset" - 1 AS last_missing, "offset" - first_missing AS missing, timestamp AS resumed_at
FROM topic_messages QUALIFY missing > 0
