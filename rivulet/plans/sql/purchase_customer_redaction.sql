SELECT DISTINCT ON (seq) seq, key,
       CASE WHEN coalesce(ends_with(key, '333'), false) THEN '000000000' ELSE customer_id END AS customer_id,
       CASE WHEN coalesce(ends_with(key, '333'), false) THEN '0000000000' ELSE credit_card_number END AS credit_card_number
FROM purchases
