WITH batch AS (
    SELECT DISTINCT referrer_url, {{referrer_domain}} AS domain_name
    FROM ({{kept_archive_views}}) WHERE referrer_url IS NOT NULL
)
SELECT *, 'inserted' AS change FROM batch ANTI JOIN stored_referrers USING (referrer_url)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_referrers USING (referrer_url)
UNION ALL SELECT *, 'kept' FROM stored_referrers ANTI JOIN batch USING (referrer_url)
