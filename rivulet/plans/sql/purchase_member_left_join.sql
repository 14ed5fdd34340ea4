WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases),
c AS (SELECT DISTINCT ON (seq) * FROM member_changes WHERE member_id IS NOT NULL),
d AS (SELECT p.seq, p.customer_id, max(c.seq) AS member_seq
      FROM p LEFT JOIN c ON c.member_id = p.customer_id AND c.ts <= p.ts
      GROUP BY p.seq, p.customer_id)
SELECT d.seq, d.customer_id,
       CASE WHEN NOT c.deleted THEN coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') END AS member_name,
       CASE WHEN NOT c.deleted THEN c.year_joined END AS year_joined
FROM d LEFT JOIN c ON c.seq = d.member_seq
