WITH batch AS (
    SELECT user_agent, {{browser_label}} AS browser, {{os_label}} AS os
    FROM (SELECT DISTINCT user_agent FROM ({{kept_archive_views}}) WHERE user_agent IS NOT NULL)
)
SELECT *, 'inserted' AS change FROM batch ANTI JOIN stored_agents USING (user_agent)
UNION ALL SELECT *, 'updated' FROM batch SEMI JOIN stored_agents USING (user_agent)
UNION ALL SELECT *, 'kept' FROM stored_agents ANTI JOIN batch USING (user_agent)
