SELECT CAST(row_number() OVER (ORDER BY success_metric DESC, app_id) AS INTEGER) AS rank, app_id, name, price_tier,
       success_metric
FROM current_features WHERE success_metric IS NOT NULL
ORDER BY success_metric DESC, app_id LIMIT 100
