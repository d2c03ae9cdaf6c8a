SELECT user_agent, {{browser_label}} AS browser, {{os_label}} AS os
FROM (SELECT DISTINCT user_agent FROM ({{kept_message_views}}) WHERE user_agent IS NOT NULL)
