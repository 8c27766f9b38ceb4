SELECT * FROM {{summary_mart_rebuild}} WHERE granularity = 'Weekly'
