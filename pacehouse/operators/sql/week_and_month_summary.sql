SELECT * EXCLUDE (active_athletes) FROM {{period_summary}} WHERE granularity IN ('Weekly', 'Monthly')
