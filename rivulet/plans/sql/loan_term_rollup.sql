WITH a AS (SELECT DISTINCT ON (seq) * FROM loan_applications),
r AS (SELECT *, coalesce(credit_rating, 0) AS rating,
             (coalesce(reported_debt, 0) / 12.0 + coalesce(amount_requested, 0) / nullif(coalesce(term, 0) * 12.0, 0))
               / nullif(coalesce(reported_income, 0) / 12.0, 0) AS r FROM a),
d AS (SELECT *, coalesce(isfinite(r) AND r <= 0.49 AND rating > 550, false) AS ok,
             CASE WHEN coalesce(term, 0) <= 10 THEN 'SHORT' WHEN coalesce(term, 0) <= 15 THEN 'SHORT-MID'
                  WHEN coalesce(term, 0) <= 19 THEN 'MID-LONG' ELSE 'LONG' END AS term_bucket FROM r)
SELECT term_bucket, count(*) FILTER (WHERE ok) AS approved_count,
       coalesce(sum(coalesce(amount_requested, 0)) FILTER (WHERE ok), 0) AS approved_amount,
       count(*) FILTER (WHERE NOT ok) AS rejected_count,
       coalesce(sum(coalesce(amount_requested, 0)) FILTER (WHERE NOT ok), 0) AS rejected_amount
FROM d GROUP BY term_bucket
