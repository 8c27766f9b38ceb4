WITH staged AS (
    SELECT *, file_name = min(file_name) OVER (PARTITION BY id) AS is_appended
    FROM {{extract_increment}} SEMI JOIN webhook_events USING (athlete_id)
), months AS (
    SELECT date_trunc('month', timezone('UTC', start_datetime)) AS month, count(*) AS runs
    FROM (SELECT start_datetime FROM activities UNION ALL SELECT start_datetime FROM staged WHERE is_appended)
    GROUP BY month
), files AS (
    SELECT
        file_name, athlete_id, count(*) AS rows_staged, count(*) FILTER (is_appended) AS rows_appended,
        date_trunc('month', timezone('UTC', min(start_datetime))) AS month
    FROM staged
    GROUP BY file_name, athlete_id
)
SELECT
    file_name, athlete_id, rows_staged, 1::BIGINT AS notices, rows_appended,
    least(rows_appended, 1) AS completions, coalesce(runs, 0) AS month_runs
FROM files LEFT JOIN months USING (month)
