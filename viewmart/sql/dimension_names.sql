-- The four dimensions.
SELECT unnest(['dim_time', 'dim_product', 'dim_referrer', 'dim_user_agent']) AS table_name
