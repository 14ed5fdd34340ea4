WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases)
SELECT store_id, lower(regexp_replace(department, '^\s+|\s+$', '', 'g')) AS department_norm,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS sale_day, count(*) AS purchase_count,
       CAST(sum(coalesce(list_sum(list_transform(purchased_items, lambda x: coalesce(x.quantity, 0))), 0)) AS BIGINT) AS units,
       CAST(sum(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0)) AS DOUBLE) AS revenue
FROM p GROUP BY ALL
