WITH p AS (SELECT DISTINCT ON (customer_id) * FROM purchases
           WHERE customer_id IS NOT NULL ORDER BY customer_id, seq DESC),
e AS (SELECT DISTINCT ON (employee_id) * FROM employees
      WHERE employee_id IS NOT NULL ORDER BY employee_id, seq DESC)
SELECT p.customer_id, p.seq AS purchase_seq, p.store_id, p.employee_id,
       e.name AS employee_name, e.department AS employee_department
FROM p JOIN e ON e.employee_id = p.employee_id AND NOT e.deleted
