SELECT
    athlete_id, day,
    km::DOUBLE AS km_day,
    sum(km) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS km_7d,
    sum(km) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS km_28d,
    CASE WHEN km_28d > 0 THEN 4 * km_7d / km_28d END AS load_ratio
FROM {{athlete_days}}
WINDOW in_order AS (PARTITION BY athlete_id ORDER BY day)
