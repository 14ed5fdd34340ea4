WITH r AS (SELECT DISTINCT ON (seq) *, epoch_ms(ts) AS ts_ms FROM sensor_readings),
t AS (SELECT *, max(ts_ms) OVER (PARTITION BY log_partition ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM r),
w AS (SELECT *, unnest(generate_series((ts_ms // 10000) * 10000 - 50000, (ts_ms // 10000) * 10000, 10000)) AS window_start
      FROM t WHERE key IS NOT NULL AND reading IS NOT NULL AND sensor_type = 'TEMPERATURE')
SELECT key, window_start, window_start + 60000 AS window_end, CAST(count(*) AS INT) AS number_readings, sum(reading) AS temperature_sum,
       sum(reading) / count(*) AS average_reading, max(reading) AS highest_seen,
       CAST(count(*) FILTER (WHERE reading >= 115) AS INT) AS temp_threshold_exceeded_count,
       115.0::DOUBLE AS reading_threshold
FROM w WHERE window_start + 60000 > st GROUP BY key, window_start
