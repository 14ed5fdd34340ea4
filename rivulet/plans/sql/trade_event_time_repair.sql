WITH t AS (SELECT DISTINCT ON (seq) * FROM trades),
s AS (
  SELECT seq, log_partition, trade_time,
         trade_time IS NOT NULL AND trade_time >= 0 AS valid,
         max(CASE WHEN trade_time IS NOT NULL AND trade_time >= 0 THEN trade_time END)
           OVER (PARTITION BY log_partition ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM t)
SELECT seq, log_partition,
       make_timestamptz(CAST(CASE WHEN valid THEN trade_time ELSE best END AS BIGINT) * 1000) AS event_time,
       NOT valid AS repaired
FROM s WHERE valid OR best IS NOT NULL
