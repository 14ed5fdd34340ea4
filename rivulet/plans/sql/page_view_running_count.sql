WITH v AS (SELECT DISTINCT ON (seq) * FROM page_views)
SELECT seq, key, count(*) OVER (PARTITION BY key ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM v WHERE key IS NOT NULL
