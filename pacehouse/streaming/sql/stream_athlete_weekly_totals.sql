SELECT athlete_id, period AS week, total_runs, coalesce(total_distance_km, 0) AS total_km, runs_added
FROM {{mart_incremental_refresh}}
WHERE granularity = 'Weekly'
