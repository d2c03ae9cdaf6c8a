SELECT to_timestamp(floor(epoch_us(timestamp) / 30000000) * 30) AS interval_start,
    count(*) AS messages, sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes
FROM topic_messages GROUP BY ALL
