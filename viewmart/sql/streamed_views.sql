-- The product views in the topic, with their repeats.
SELECT * FROM ({{decoded_messages}}) WHERE collection = 'view_product_detail'
