WITH r AS (SELECT DISTINCT ON (seq) *, epoch_ms(ts) AS ts_ms FROM sensor_readings),
t AS (SELECT *, max(ts_ms) OVER (PARTITION BY log_partition ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM r),
fin AS (SELECT log_partition, max(ts_ms) AS final_st FROM r GROUP BY log_partition),
w AS (SELECT t.*, (ts_ms // 60000) * 60000 AS window_start, fin.final_st
      FROM t JOIN fin USING (log_partition) WHERE key IS NOT NULL)
SELECT key, window_start, window_start + 60000 AS window_end, count(*) AS reading_count
FROM w WHERE window_start + 60000 > st
GROUP BY key, window_start HAVING bool_and(window_start + 60000 <= final_st)
