-- The domain of referrer_url.
regexp_extract(referrer_url, 'https?://([^/]+)', 1)
