WITH logs AS (
    SELECT DISTINCT 'trades' AS stream, seq, ts FROM trades
    UNION ALL SELECT DISTINCT 'sensor_readings' AS stream, seq, ts FROM sensor_readings
    UNION ALL SELECT DISTINCT 'purchases' AS stream, seq, ts FROM purchases
    UNION ALL SELECT DISTINCT 'coffee_orders' AS stream, seq, ts FROM coffee_orders
    UNION ALL SELECT DISTINCT 'page_views' AS stream, seq, ts FROM page_views
    UNION ALL SELECT DISTINCT 'loan_applications' AS stream, seq, ts FROM loan_applications
    UNION ALL SELECT DISTINCT 'raw_records' AS stream, seq, ts FROM raw_records),
timed AS (
    SELECT stream, ts::DATE AS event_day,
           epoch_ms(max(ts) OVER (PARTITION BY stream ORDER BY seq)) - epoch_ms(ts) AS lateness_ms
    FROM logs)
SELECT stream, event_day, count(*) AS records, count(*) FILTER (lateness_ms > 0) AS late_records,
       quantile_disc(lateness_ms, 0.99) AS p99_lateness_ms, max(lateness_ms) AS max_lateness_ms
FROM timed GROUP BY ALL
