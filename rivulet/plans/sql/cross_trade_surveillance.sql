WITH once AS (
    SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq) = 1),
grouped AS (
    SELECT *, count(*) OVER (PARTITION BY broker, symbol) AS group_trades FROM once WHERE broker IS NOT NULL)
SELECT b.seq AS buy_seq, s.seq AS sell_seq, b.broker, b.symbol, epoch_ms(s.ts) - epoch_ms(b.ts) AS gap_ms,
       least(coalesce(b.number_shares, 0), coalesce(s.number_shares, 0)) AS crossed_shares, b.group_trades
FROM grouped b JOIN grouped s USING (broker, symbol)
WHERE b.is_purchase AND NOT s.is_purchase AND abs(epoch_ms(s.ts) - epoch_ms(b.ts)) <= 30000
