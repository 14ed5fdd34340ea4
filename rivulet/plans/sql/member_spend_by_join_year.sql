WITH m AS (SELECT DISTINCT ON (member_id) * FROM member_changes
           WHERE member_id IS NOT NULL ORDER BY member_id, seq DESC),
p AS (SELECT DISTINCT ON (seq) * FROM purchases)
SELECT m.year_joined, count(*) AS purchase_count, count(DISTINCT m.member_id) AS members,
       CAST(sum(coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18,0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18,6)))), 0)) AS DOUBLE) AS spend
FROM p JOIN m ON m.member_id = p.customer_id AND NOT m.deleted
GROUP BY m.year_joined
