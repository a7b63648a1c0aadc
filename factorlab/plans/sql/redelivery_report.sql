SELECT feed_seq, count(*) AS copies,
  count(DISTINCT (symbol, trade_date, CAST(open AS VARCHAR), CAST(high AS VARCHAR), CAST(low AS VARCHAR),
                  CAST(close AS VARCHAR), volume, amount, kind, published_at, note)) = 1 AS identical
FROM bar_feed
GROUP BY feed_seq
HAVING count(*) >= 2
