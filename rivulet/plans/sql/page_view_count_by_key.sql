WITH v AS (SELECT DISTINCT ON (seq) * FROM page_views)
SELECT key, count(*) AS view_count FROM v WHERE key IS NOT NULL GROUP BY key
