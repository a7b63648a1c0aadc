SELECT m.symbol, regexp_replace(f.fund_name, '^[\s　]+|[\s　]+$', '', 'g') AS fund_name
FROM (SELECT DISTINCT symbol FROM universe_members
      WHERE list_name = 'sector_core' AND added_on <= DATE '2020-06-30'
        AND (removed_on IS NULL OR DATE '2020-06-30' < removed_on)) m
LEFT JOIN funds f ON m.symbol = f.symbol
