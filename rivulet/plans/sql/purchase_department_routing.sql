SELECT DISTINCT ON (seq) seq, department,
       CASE WHEN department IN ('coffee', 'electronics') THEN department ELSE 'purchases' END AS route
FROM purchases
