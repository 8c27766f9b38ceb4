SELECT * FROM activities UNION ALL SELECT * FROM {{appended_rows}}
