SELECT symbol, effective_date, shares_outstanding
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, effective_date ORDER BY announced_at DESC, shares_outstanding DESC NULLS LAST) AS rn
  FROM share_changes
)
WHERE rn = 1
