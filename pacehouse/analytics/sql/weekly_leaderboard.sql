SELECT
    week, athlete_id,
    rank() OVER (PARTITION BY week ORDER BY entrants.km DESC)::INTEGER AS place,
    entrants.km::DOUBLE AS km,
    runs,
    entrants.km::DOUBLE / sum(entrants.km) OVER (PARTITION BY week) AS share
FROM {{athlete_weeks}} AS entrants
WHERE entrants.km > 0
QUALIFY place <= 10
