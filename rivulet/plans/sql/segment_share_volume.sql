WITH cur AS (
  SELECT key, arg_max(share_price, seq) AS share_price, arg_max(coalesce(number_shares, 0), seq) AS shares
  FROM trades WHERE key IS NOT NULL GROUP BY key)
SELECT l.market_segment, CAST(sum(c.shares) AS BIGINT) AS share_volume,
       sum(c.shares * c.share_price) AS dollar_volume
FROM cur c LEFT JOIN listings l ON l.symbol = c.key
GROUP BY l.market_segment
