WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases),
u AS (SELECT zip_code, unnest(purchased_items) AS it FROM p)
SELECT zip_code, CAST(make_timestamp(it.purchase_date * 1000) AS DATE) AS pattern_day,
       count(*) AS item_rows, count(DISTINCT it.item) AS distinct_items,
       coalesce(sum(it.price), 0) AS amount
FROM u GROUP BY ALL
