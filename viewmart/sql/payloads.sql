-- Every message, with its payload in doc if that is UTF-8 and exactly one JSON value.
-- DuckDB also accepts trailing commas, NaN and Infinity; the pattern rules those out.
SELECT * EXCLUDE (text),
    CASE WHEN json_valid(text) AND NOT regexp_matches(
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN text::JSON END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
