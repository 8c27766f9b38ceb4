WITH rebuilt AS (
    WITH table_rows AS (SELECT *, athlete_id AS part FROM {{load_staged_files}})
    SELECT * FROM {{week_and_month_summary}}
), added AS (
    WITH table_rows AS (SELECT *, athlete_id AS part FROM {{appended_rows}})
    SELECT * FROM {{week_and_month_summary}}
)
SELECT part AS athlete_id, rebuilt.* EXCLUDE (part), added.total_runs AS runs_added
FROM rebuilt JOIN added USING (part, granularity)
WHERE rebuilt.period IS NOT DISTINCT FROM added.period
