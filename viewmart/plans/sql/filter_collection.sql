SELECT * EXCLUDE (timestamp) FROM ({{streamed_views}})
