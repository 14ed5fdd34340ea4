SELECT DISTINCT ON (seq) seq, key, sensor_type,
       CASE WHEN sensor_type = 'PROXIMITY' THEN reading / 0.3048 ELSE reading END AS reading,
       CASE WHEN sensor_type = 'TEMPERATURE' THEN 'temp-reading' ELSE 'proximity-reading' END AS route
FROM sensor_readings WHERE sensor_type IN ('TEMPERATURE', 'PROXIMITY')
