SELECT athlete_id, day, count(*) AS runs, sum(km) AS km FROM {{dated_activities}} GROUP BY athlete_id, day
