-- The operating system of user_agent.
coalesce((
    SELECT arg_min(family, rule_no) FROM agent_rules
    WHERE kind = 'os' AND regexp_matches(user_agent, pattern)
), 'Other')
