SELECT price_tier, AVG(success_metric) AS avg_success, COUNT(*) AS row_count
FROM features
WHERE trim(price_tier, ' ') IS NOT NULL AND trim(price_tier, ' ') NOT IN ('', '0')
  AND success_metric IS NOT NULL AND NOT isnan(success_metric) AND success_metric >= 0 AND isfinite(success_metric)
GROUP BY price_tier ORDER BY price_tier
