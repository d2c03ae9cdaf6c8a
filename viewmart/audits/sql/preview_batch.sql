SELECT row_number() OVER (ORDER BY timestamp, partition, "offset")::INT AS position,
    partition, "offset", _id, time_stamp, collection, product_id, current_url
FROM ({{decoded_messages}}) QUALIFY position <= 5
