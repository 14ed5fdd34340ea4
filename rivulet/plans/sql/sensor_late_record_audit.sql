WITH r AS (SELECT DISTINCT ON (seq) *, epoch_ms(ts) AS ts_ms FROM sensor_readings),
t AS (SELECT *, max(ts_ms) OVER (PARTITION BY log_partition ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
      FROM r),
w AS (SELECT *, (ts_ms // 60000) * 60000 + 60000 AS window_end FROM t)
SELECT seq, 'grace_30s' AS rule, key, log_partition, st - ts_ms AS lateness_ms
FROM w WHERE key IS NOT NULL AND window_end + 30000 <= st
UNION ALL
SELECT seq, 'no_grace' AS rule, key, log_partition, st - ts_ms AS lateness_ms
FROM w WHERE key IS NOT NULL AND reading IS NOT NULL AND sensor_type = 'TEMPERATURE' AND window_end <= st
