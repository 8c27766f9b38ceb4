SELECT
    cells_per_degree,
    floor(start_latitude * cells_per_degree)::INTEGER AS cell_lat,
    floor(start_longitude * cells_per_degree)::INTEGER AS cell_lon,
    count(DISTINCT id) AS distinct_ids,
    count(DISTINCT athlete_id) AS athletes,
    max(start_datetime) AS last_start
FROM (SELECT *, unnest([1, 16, 256]) AS cells_per_degree FROM {{located_activities}})
GROUP BY cells_per_degree, cell_lat, cell_lon
