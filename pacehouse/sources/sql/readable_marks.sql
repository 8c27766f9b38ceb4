-- The athletes whose state document is valid JSON and names an instant with its offset.
WITH texts AS (
    SELECT athlete_id, CASE WHEN json_valid(document) THEN document ->> '$.last_activity_dt' END AS text
    FROM sync_states
)
SELECT athlete_id, try_cast(text AS TIMESTAMPTZ) AS mark
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)') AND mark IS NOT NULL
