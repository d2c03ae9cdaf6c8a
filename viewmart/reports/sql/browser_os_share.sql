SELECT ['browser_os', 'browser', 'os', 'all'][grouping(browser, os) + 1] AS level, browser, os,
    count(*) AS views, count(DISTINCT device_id) AS devices,
    count(*) / (SELECT count(*) FROM stored_views) AS share
FROM stored_views LEFT JOIN stored_agents USING (user_agent)
GROUP BY CUBE (browser, os) HAVING count(*) > 0
