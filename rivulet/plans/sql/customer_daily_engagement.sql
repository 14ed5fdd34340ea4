WITH v AS (SELECT DISTINCT ON (seq) CAST(user_id AS VARCHAR) AS customer_id, ts FROM page_views),
p AS (SELECT DISTINCT ON (seq) customer_id, ts, coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) AS spend FROM purchases),
c AS (SELECT DISTINCT ON (seq) customer_id, ts, coalesce(price, 0) AS price FROM coffee_orders),
a AS (SELECT customer_id, ts, 1 AS v, 0 AS p, 0 AS c, CAST(0 AS DECIMAL(38,6)) AS s, 0.0::DOUBLE AS cs FROM v
      UNION ALL SELECT customer_id, ts, 0, 1, 0, spend, 0.0 FROM p
      UNION ALL SELECT customer_id, ts, 0, 0, 1, 0, price FROM c)
SELECT customer_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS activity_day,
       CAST(sum(v) AS BIGINT) AS views, CAST(sum(p) AS BIGINT) AS purchases,
       CAST(sum(c) AS BIGINT) AS coffee_orders, CAST(sum(s) AS DOUBLE) AS store_spend,
       sum(cs) AS coffee_spend
FROM a WHERE customer_id IS NOT NULL GROUP BY ALL
