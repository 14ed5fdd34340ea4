WITH t AS (SELECT DISTINCT ON (seq) * FROM trades)
SELECT symbol,
       CAST(sum(CASE WHEN coalesce(is_purchase, false) THEN coalesce(number_shares, 0) ELSE 0 END) AS BIGINT) AS purchase_share_volume,
       CAST(sum(CASE WHEN coalesce(is_purchase, false) THEN 0 ELSE coalesce(number_shares, 0) END) AS BIGINT) AS sales_share_volume,
       sum(CASE WHEN coalesce(is_purchase, false) THEN coalesce(number_shares, 0) * share_price ELSE 0 END) AS purchase_dollar_amount,
       sum(CASE WHEN coalesce(is_purchase, false) THEN 0 ELSE coalesce(number_shares, 0) * share_price END) AS sales_dollar_amount,
       max(share_price) AS highest_price, min(share_price) AS lowest_price
FROM t GROUP BY symbol
