WITH norm AS (
  SELECT feed_seq, trim(symbol) AS symbol, trade_date,
         CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, amount, kind, published_at
  FROM bar_feed
  WHERE published_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00'
    AND kind IN ('final', 'correction')
), valid AS (
  SELECT n.* FROM norm n
  WHERE n.trade_date IN (SELECT cal_date FROM trade_calendar WHERE is_open)
    AND n.open > 0 AND n.high > 0 AND n.low > 0 AND n.close > 0
    AND n.low <= least(n.open, n.close) AND n.high >= greatest(n.open, n.close)
    AND n.volume >= 0 AND n.amount >= 0
)
SELECT symbol, trade_date, open, high, low, close, volume, amount, feed_seq, published_at
FROM valid
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY published_at DESC, feed_seq DESC) = 1
