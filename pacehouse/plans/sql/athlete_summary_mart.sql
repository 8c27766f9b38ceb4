WITH table_rows AS (SELECT *, athlete_id AS part FROM activities)
SELECT part AS athlete_id, * EXCLUDE (part) FROM {{week_and_month_summary}}
