SELECT * EXCLUDE (timestamp) FROM ({{decoded_messages}})
