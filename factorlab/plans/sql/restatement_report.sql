--@uses validated_feed
WITH cand AS (
  SELECT * FROM validated_feed WHERE reason IS NULL AND kind IN ('final', 'correction')
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY published_at, feed_seq) AS r_first,
    row_number() OVER (PARTITION BY symbol, trade_date ORDER BY published_at DESC, feed_seq DESC) AS r_last,
    count(DISTINCT feed_seq) OVER (PARTITION BY symbol, trade_date) AS versions
  FROM cand
)
SELECT l.symbol, l.trade_date, l.versions, f.close AS first_close, l.close,
       l.close / f.close - 1 AS close_change, f.volume AS first_volume, l.volume
FROM ranked l JOIN ranked f ON l.symbol = f.symbol AND l.trade_date = f.trade_date AND f.r_first = 1
WHERE l.r_last = 1 AND l.feed_seq <> f.feed_seq
  AND (l.close <> f.close OR l.volume <> f.volume OR l.amount <> f.amount)
