WITH t AS (SELECT DISTINCT ON (seq) * FROM trades)
SELECT substring(customer_name, 1, 6) AS new_key, count(*) AS record_count
FROM t WHERE customer_name IS NOT NULL GROUP BY new_key
