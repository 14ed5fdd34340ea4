WITH t AS (SELECT DISTINCT ON (seq) * FROM trades)
SELECT t.symbol, CAST(t.ts AT TIME ZONE 'UTC' AS DATE) AS trade_day,
       l.company_name, l.market_segment,
       count(*) AS trade_count,
       CAST(sum(coalesce(t.number_shares, 0)) AS BIGINT) AS shares,
       sum(coalesce(t.number_shares, 0) * t.share_price) AS dollar_volume
FROM t LEFT JOIN listings l ON l.symbol = t.symbol
GROUP BY t.symbol, trade_day, l.company_name, l.market_segment
