WITH a AS (SELECT DISTINCT ON (seq) * FROM loan_applications),
r AS (SELECT seq, customer_id, coalesce(credit_rating, 0) AS rating,
             (coalesce(reported_debt, 0) / 12.0 + coalesce(amount_requested, 0) / nullif(coalesce(term, 0) * 12.0, 0))
               / nullif(coalesce(reported_income, 0) / 12.0, 0) AS r FROM a),
d AS (SELECT seq, customer_id, rating, CASE WHEN isfinite(r) THEN r END AS ratio FROM r)
SELECT seq, customer_id, ratio, coalesce(ratio <= 0.49 AND rating > 550, false) AS approved,
       CASE WHEN coalesce(ratio <= 0.49 AND rating > 550, false) THEN 'accepted' ELSE 'rejected' END AS route
FROM d
