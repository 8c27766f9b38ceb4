WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda part: regexp_matches(part, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT line, place, word = lag(word) OVER (PARTITION BY line ORDER BY place) AS echoes,
        CASE WHEN count(*) OVER ahead = 5 THEN string_agg(word, ' ') OVER ahead END AS spelled
    FROM (SELECT line, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), covered AS (
    SELECT line, echoes, bool_or(recurs) OVER (PARTITION BY line ORDER BY place ROWS 4 PRECEDING) AS repeated
    FROM (SELECT *, count(spelled) OVER (PARTITION BY line, spelled) > 1 AS recurs FROM windows)
), repeats AS (
    SELECT line, count(*) FILTER (repeated) AS repeated, count(*) FILTER (echoes) AS echoes FROM covered GROUP BY line
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 100 * echoes <= 40 * n_words
        AND 10 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * len(regexp_extract_all(whole, '\p{Lu}')) <= word_chars
        AND 100 * len(regexp_extract_all(whole, '[^\p{L}\p{M}\x20\x09-\x0D]')) <= 60 * word_chars AS kept
FROM texts LEFT JOIN repeats USING (line)
