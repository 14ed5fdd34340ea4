SELECT DISTINCT ON (seq) seq, member_id, deleted,
       CASE WHEN NOT deleted THEN upper(trim(coalesce(first_name, ''))) || ' ' || upper(trim(coalesce(last_name, ''))) END AS display_name
FROM member_changes WHERE member_id IS NOT NULL
