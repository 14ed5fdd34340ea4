WITH sold AS (
    SELECT DISTINCT ON (seq) seq, ts, employee_id,
           coalesce(list_sum(list_transform(purchased_items, lambda x: CAST(coalesce(x.quantity, 0) AS DECIMAL(18, 0)) * CAST(coalesce(x.price, 0) AS DECIMAL(18, 6)))), 0) AS revenue
    FROM purchases
), deciding AS (
    SELECT s.seq, any_value(s.revenue) AS revenue, any_value(s.employee_id) AS employee_id,
           arg_max({'department': e.department, 'deleted': coalesce(e.deleted, false)}, e.seq) AS change
    FROM sold s JOIN employees e ON e.employee_id = s.employee_id AND e.ts <= s.ts
    GROUP BY s.seq
)
SELECT employee_id, change.department AS department, count(*) AS purchase_count, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM deciding WHERE NOT change.deleted
GROUP BY ALL
