-- In these tables NFKC changes only the ideographic space, which the trim removes as well.
WITH keyed AS (
  SELECT regexp_replace(fund_name, '^[\s　]+|[\s　]+$', '', 'g') AS fund_name, symbol
  FROM funds WHERE fund_name IS NOT NULL
)
SELECT fund_name, count(DISTINCT symbol) AS n_funds, list_sort(list(DISTINCT symbol)) AS symbols
FROM keyed GROUP BY fund_name HAVING count(DISTINCT symbol) >= 2
