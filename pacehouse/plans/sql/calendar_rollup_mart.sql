WITH table_rows AS (SELECT *, NULL AS part FROM activities)
SELECT * EXCLUDE (part) FROM {{period_summary}} WHERE granularity NOT IN ('Weekly', 'Monthly')
