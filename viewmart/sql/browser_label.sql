-- The browser of user_agent.
coalesce((
    SELECT arg_min(family, rule_no) FROM agent_rules
    WHERE kind = 'browser' AND regexp_matches(user_agent, pattern)
), 'Other')
