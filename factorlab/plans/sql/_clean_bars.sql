--@uses validated_feed
SELECT symbol, trade_date, open, high, low, close, volume, amount, feed_seq, published_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY published_at DESC, feed_seq DESC) AS rn
  FROM validated_feed
  WHERE reason IS NULL AND kind IN ('final', 'correction')
)
WHERE rn = 1
