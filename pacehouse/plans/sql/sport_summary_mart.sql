WITH sports AS (
    SELECT id, lower(trim(sport_type, ' ')) AS sport
    FROM raw_activities
    WHERE sport != ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, sport DESC) = 1
), table_rows AS (
    SELECT *, coalesce(sport, 'unknown') AS part FROM activities LEFT JOIN sports USING (id)
)
SELECT part AS sport, * EXCLUDE (part) FROM {{week_and_month_summary}}
