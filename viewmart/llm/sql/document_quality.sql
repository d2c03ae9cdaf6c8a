WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT row_no, source, md5(body) AS content, line,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS parts,
           regexp_replace(lower(array_to_string(parts, ' ')), '[0-9]+', '0', 'g') AS form
    FROM (SELECT row_no, source, body, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(parts) > 0
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, form)
              > greatest(5, 0.005 * count(DISTINCT content) OVER (PARTITION BY source)) AS goes
    FROM lines
), by_lines AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS repeats,
           count(*) FILTER (goes) AS removed_lines, sum(len(parts)) FILTER (goes) AS removed_words
    FROM judged_lines GROUP BY row_no
), runs AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), by_runs AS (
    SELECT row_no, count(DISTINCT place + step) AS repeats
    FROM (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
         range(3) AS steps(step)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(by_lines.repeats, 0) AS n_dup_lines,
       coalesce(by_runs.repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM docs LEFT JOIN by_lines USING (row_no) LEFT JOIN by_runs USING (row_no)
