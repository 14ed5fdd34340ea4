WITH c AS (SELECT DISTINCT ON (seq) * FROM coffee_orders),
p AS (SELECT DISTINCT ON (seq) *, CAST(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0) AS DOUBLE) AS spend FROM purchases)
SELECT c.seq AS coffee_seq, p.seq AS purchase_seq, p.customer_id, c.drink,
       CAST(len(p.purchased_items) AS INT) AS items_purchased,
       coalesce(c.price, 0) + p.spend + CASE WHEN p.spend > 50 THEN 50 ELSE 0 END AS points
FROM c JOIN p ON c.customer_id = p.customer_id
 AND abs(epoch_ms(c.ts) - epoch_ms(p.ts)) <= 1800000
