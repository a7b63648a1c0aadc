--@uses validated_feed
SELECT feed_seq, any_value(symbol) AS symbol, any_value(trade_date) AS trade_date,
       any_value(kind) AS kind, any_value(reason) AS reason
FROM validated_feed
WHERE reason IS NOT NULL
GROUP BY feed_seq
