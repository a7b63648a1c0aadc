-- DuckDB can fold isnan() to false from Parquet statistics, so NaN is detected by its text form.
WITH norm AS (
  SELECT feed_seq, trim(symbol) AS symbol, trade_date,
         CASE WHEN CAST(open AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE open END AS open,
         CASE WHEN CAST(high AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE high END AS high,
         CASE WHEN CAST(low AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE low END AS low,
         CASE WHEN CAST(close AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE close END AS close,
         volume, amount, kind, published_at
  FROM bar_feed
), open_day AS (
  SELECT DISTINCT cal_date FROM trade_calendar WHERE is_open
)
SELECT n.*,
  CASE
    WHEN o.cal_date IS NULL THEN 'closed_day'
    WHEN n.open IS NULL OR n.high IS NULL OR n.low IS NULL OR n.close IS NULL
      OR n.open <= 0 OR n.high <= 0 OR n.low <= 0 OR n.close <= 0 THEN 'bad_price'
    WHEN n.low > least(n.open, n.close) OR n.high < greatest(n.open, n.close) THEN 'bad_range'
    WHEN n.volume IS NULL OR n.volume < 0 THEN 'bad_volume'
    WHEN n.amount IS NULL OR n.amount < 0 THEN 'bad_amount'
  END AS reason
FROM norm n LEFT JOIN open_day o ON n.trade_date = o.cal_date
