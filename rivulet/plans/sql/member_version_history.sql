WITH c AS (SELECT DISTINCT ON (seq) * FROM member_changes WHERE member_id IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY member_id ORDER BY ts, seq) AS valid_to FROM c)
SELECT seq, member_id, ts AS valid_from, valid_to, first_name, last_name, address, year_joined, age
FROM n WHERE NOT deleted
