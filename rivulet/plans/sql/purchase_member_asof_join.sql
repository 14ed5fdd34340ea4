WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases),
c AS (SELECT DISTINCT ON (seq) * FROM member_changes WHERE member_id IS NOT NULL),
d AS (SELECT p.seq, p.customer_id, arg_max(c.seq, (c.ts, c.seq)) AS member_seq
      FROM p JOIN c ON c.member_id = p.customer_id AND c.ts <= p.ts
      GROUP BY p.seq, p.customer_id)
SELECT d.seq, d.customer_id, d.member_seq, c.address, c.year_joined
FROM d JOIN c ON c.seq = d.member_seq WHERE NOT c.deleted
