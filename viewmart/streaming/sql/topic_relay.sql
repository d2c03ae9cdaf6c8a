SELECT doc::TEXT AS value FROM ({{payloads}}) WHERE doc IS NOT NULL
