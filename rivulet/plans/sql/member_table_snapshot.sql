WITH l AS (SELECT DISTINCT ON (member_id) * FROM member_changes
           WHERE member_id IS NOT NULL ORDER BY member_id, seq DESC)
SELECT member_id, seq, ts, first_name, last_name, address, year_joined, age FROM l WHERE NOT deleted
