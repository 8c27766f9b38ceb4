SELECT * EXCLUDE (failed) FROM {{completed_loads}}
