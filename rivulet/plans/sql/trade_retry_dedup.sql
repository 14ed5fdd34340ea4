WITH t AS (SELECT DISTINCT ON (seq) * FROM trades),
firsts AS (SELECT trade_id, min(seq) AS seq, count(*) AS copies FROM t GROUP BY trade_id)
SELECT f.trade_id, f.seq, t.symbol, t.share_price, t.number_shares, t.is_purchase, f.copies
FROM firsts f JOIN t ON t.seq = f.seq
