-- The topic as one batch: the first product view of each _id.
SELECT * FROM ({{streamed_views}})
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY partition, "offset") = 1
