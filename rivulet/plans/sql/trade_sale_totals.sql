SELECT DISTINCT ON (seq) seq, key, symbol, coalesce(number_shares, 0) * share_price AS total,
       log_partition, ts
FROM trades
