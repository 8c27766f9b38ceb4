SELECT * FROM {{summary_mart_rebuild}} WHERE EXISTS (SELECT 1 FROM {{completed_loads}})
