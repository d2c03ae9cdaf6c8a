WITH agents AS (
    SELECT user_agent, browser AS old_browser, os AS old_os,
        {{browser_label}} AS new_browser, {{os_label}} AS new_os
    FROM stored_agents
)
SELECT old_browser, old_os, new_browser, new_os,
    count(DISTINCT user_agent) AS agents, count(inserted_at) AS views
FROM agents LEFT JOIN stored_views USING (user_agent)
GROUP BY ALL
