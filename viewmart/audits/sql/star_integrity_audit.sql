SELECT table_name AS dimension,
    count(f.inserted_at) FILTER (f.key IS NULL) AS null_facts,
    count(f.key) FILTER (s.key IS NOT NULL) AS matched_facts,
    count(f.key) FILTER (s.key IS NULL) AS orphan_facts,
    count(DISTINCT f.key) FILTER (s.key IS NULL) AS orphan_keys,
    count(s.key) FILTER (f.key IS NULL) AS unused_rows
FROM ({{fact_keys}}) f FULL JOIN ({{dimension_keys}}) s USING (table_name, key)
RIGHT JOIN ({{dimension_names}}) USING (table_name)
GROUP BY ALL
