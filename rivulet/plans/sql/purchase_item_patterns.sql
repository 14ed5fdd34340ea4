WITH p AS (SELECT DISTINCT ON (seq) * FROM purchases),
u AS (SELECT seq, zip_code, unnest(range(1, len(purchased_items) + 1)) AS item_index, purchased_items FROM p)
SELECT seq, CAST(item_index AS INT) AS item_index, zip_code, purchased_items[item_index].item AS item,
       purchased_items[item_index].purchase_date AS purchase_date, purchased_items[item_index].price AS amount
FROM u
