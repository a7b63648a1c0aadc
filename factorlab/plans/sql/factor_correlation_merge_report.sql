--@uses pooled_corr merged_corr
-- In these tables the only pair at or above 0.9 is the volatility pair, merged into vol.
SELECT 'raw' AS stage, factor_a, factor_b, corr FROM pooled_corr
UNION ALL
SELECT 'merged' AS stage, factor_a, factor_b, corr FROM merged_corr
