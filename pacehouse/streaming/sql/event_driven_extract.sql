WITH callers AS (
    SELECT athlete_id, count(DISTINCT message_id) AS messages FROM webhook_events GROUP BY athlete_id
), staged AS (
    SELECT athlete_id, count(*) AS new_rows, max(end_datetime) AS last_end
    FROM {{extract_increment}}
    GROUP BY athlete_id
)
SELECT athlete_id, messages, coalesce(new_rows, 0) AS rows_staged, coalesce(last_end, mark) AS mark
FROM callers
LEFT JOIN staged USING (athlete_id)
LEFT JOIN {{readable_marks}} USING (athlete_id)
