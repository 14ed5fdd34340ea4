WITH r AS (SELECT DISTINCT ON (seq) * FROM sensor_readings)
SELECT key, CAST(count(*) AS INT) AS number_readings, sum(reading) AS temperature_sum,
       sum(reading) / count(*) AS average_reading, max(reading) AS highest_seen,
       CAST(count(*) FILTER (WHERE reading >= 115) AS INT) AS temp_threshold_exceeded_count,
       115.0::DOUBLE AS reading_threshold
FROM r WHERE key IS NOT NULL AND reading IS NOT NULL AND sensor_type = 'TEMPERATURE' GROUP BY key
