WITH t AS (SELECT DISTINCT ON (seq) seq, key, share_price,
                  CAST(coalesce(number_shares, 0) AS DOUBLE) AS volume
           FROM trades WHERE key IS NOT NULL),
w AS (
  SELECT seq, key, share_price, volume,
         row_number() OVER k AS pos,
         avg(share_price) OVER (k ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS p_incl,
         avg(share_price) OVER (k ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS p_prev,
         avg(volume) OVER (k ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v_incl,
         avg(volume) OVER (k ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS v_prev
  FROM t WINDOW k AS (PARTITION BY key ORDER BY seq)),
a AS (
  SELECT seq, key, share_price, volume,
         CASE WHEN pos >= 20 THEN p_incl ELSE 0 END AS average_price,
         CASE WHEN pos - 1 >= 20 THEN p_prev ELSE 0 END AS prev_price,
         CASE WHEN pos >= 20 THEN v_incl ELSE 0 END AS average_volume,
         CASE WHEN pos - 1 >= 20 THEN v_prev ELSE 0 END AS prev_volume
  FROM w)
SELECT seq, key,
       CASE WHEN prev_price = 0 THEN 1.0 ELSE (share_price / prev_price - 1) * 100 END AS price_differential,
       average_price,
       CASE WHEN prev_volume = 0 THEN 1.0 ELSE (volume / prev_volume - 1) * 100 END AS share_differential,
       average_volume
FROM a
