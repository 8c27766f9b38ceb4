-- The enclosing statement's table_rows with their rounded measures, UTC day, Sunday and first of the month.
SELECT
    *,
    round(distance::VARCHAR::DECIMAL(32, 12) * 0.001, 2) AS km,
    round(time / 60, 2)::DECIMAL(30, 2) AS minutes,
    round(elevation_gain::VARCHAR::DECIMAL(32, 12) * 0.001, 4) AS climb_km,
    timezone('UTC', start_datetime)::DATE AS day,
    day - dayofweek(day)::INTEGER AS week,
    date_trunc('month', day)::DATE AS month
FROM table_rows
