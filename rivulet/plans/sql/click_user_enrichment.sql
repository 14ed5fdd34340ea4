WITH v AS (SELECT DISTINCT ON (seq) * FROM page_views),
c AS (SELECT DISTINCT ON (seq) * FROM member_changes WHERE member_id IS NOT NULL),
d AS (SELECT v.seq, v.user_id, v.url, arg_max(c.seq, c.seq) AS member_seq
      FROM v JOIN c ON c.member_id = CAST(v.user_id AS VARCHAR) AND c.ts <= v.ts
      GROUP BY v.seq, v.user_id, v.url)
SELECT d.seq, d.user_id, d.member_seq,
       coalesce(c.first_name, 'null') || ' ' || coalesce(c.last_name, 'null') || '@' ||
       coalesce(c.address, 'null') || ' clicked ' || coalesce(d.url, 'null') AS description
FROM d JOIN c ON c.seq = d.member_seq WHERE NOT c.deleted
