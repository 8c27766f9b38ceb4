WITH texts AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT line, doc_id, unnest(list_append(words, NULL)) AS word, unnest(range(len(words) + 1)) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(word) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS spelled
    FROM words
    WINDOW ahead AS (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, coalesce(spelled IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY spelled), false) AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM covered
GROUP BY line, doc_id
