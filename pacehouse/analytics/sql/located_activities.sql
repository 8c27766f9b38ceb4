SELECT * FROM activities
WHERE abs(start_latitude) <= 90 AND abs(start_longitude) <= 180 AND (start_latitude != 0 OR start_longitude != 0)
