SELECT DISTINCT ON (seq) seq, department, CAST(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) AS DOUBLE) AS total, coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) > 10 AS reward_eligible,
       CASE WHEN lower(department) = 'coffee' THEN 'coffee'
            WHEN lower(department) = 'electronics' THEN 'electronics' ELSE 'purchases' END AS route
FROM purchases
