WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases)
SELECT seq, purchased_items[1].customer_id AS customer_id, CAST(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) AS DOUBLE) AS total,
       CAST(trunc(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0)) * 4 AS INT) AS points
FROM p WHERE len(purchased_items) > 0
