-- The staged rows that a load appends: new ids, from the first file that has them.
SELECT * EXCLUDE (file_name)
FROM staged_activities ANTI JOIN activities USING (id)
QUALIFY file_name = min(file_name) OVER (PARTITION BY id)
