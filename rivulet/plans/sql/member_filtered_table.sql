WITH l AS (SELECT DISTINCT ON (member_id) * FROM member_changes
           WHERE member_id IS NOT NULL ORDER BY member_id, seq DESC)
SELECT member_id, seq, first_name, last_name FROM l
WHERE NOT deleted AND coalesce(contains(first_name, 'g'), false)
