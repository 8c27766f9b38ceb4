SELECT
    date_trunc('month', timezone('UTC', start_datetime))::DATE AS month,
    count(*) AS row_count,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT athlete_id) AS athletes,
    min(id) AS min_id,
    max(id) AS max_id,
    min(start_datetime) AS first_start,
    max(end_datetime) AS last_end
FROM activities
GROUP BY month
