WITH l AS (SELECT DISTINCT ON (member_id) * FROM member_changes
           WHERE member_id IS NOT NULL ORDER BY member_id, seq DESC)
SELECT CASE WHEN regexp_full_match(trim(member_id), '[+-]?[0-9]+')
            THEN CASE WHEN right(trim(member_id), 1) IN ('0','2','4','6','8') THEN 'even' ELSE 'odd' END END AS member_group,
       CAST(sum(CASE WHEN deleted THEN 0 ELSE 1 END) AS BIGINT) AS live_members
FROM l GROUP BY member_group
