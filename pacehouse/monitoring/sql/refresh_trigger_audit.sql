SELECT
    timezone('UTC', logged_at)::DATE AS day,
    count(*) AS all_events,
    count(failed) AS triggers,
    count(*) FILTER (failed) AS failed_loads,
    count(*) FILTER (NOT failed AND table_id IS DISTINCT FROM 'activities') AS other_table_loads,
    count(*) FILTER (NOT failed AND table_id = 'activities') AS useful_loads
FROM (SELECT DISTINCT event_id, logged_at FROM audit_events)
LEFT JOIN {{completed_loads}} USING (event_id, logged_at)
GROUP BY day
