WITH c0 AS (SELECT DISTINCT ON (seq) * FROM coffee_orders),
c AS (SELECT *, max(purchase_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM c0),
p0 AS (SELECT DISTINCT ON (seq) *, CAST(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) AS DOUBLE) AS amount FROM purchases),
p AS (SELECT *, max(purchase_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st FROM p0)
SELECT c.seq AS coffee_seq, p.seq AS purchase_seq, p.customer_id, p.amount,
       CAST(CASE WHEN p.amount < 25 THEN 15 WHEN p.amount < 50 THEN 50 ELSE 75 END AS INT) AS reward_points
FROM c JOIN p ON c.customer_id = p.customer_id
 AND abs(c.purchase_date - p.purchase_date) <= 1800000
WHERE c.purchase_date IS NOT NULL AND p.purchase_date IS NOT NULL
  AND NOT coalesce(c.purchase_date < c.st - 1920000, false)
  AND NOT coalesce(p.purchase_date < p.st - 1920000, false)
