WITH scored AS (
  SELECT app_id, scraped_at, price, any_value(f.success_metric) AS success_metric
  FROM captures c JOIN features f USING (app_id, scraped_at, price)
  WHERE c.positive_ratings IS NOT DISTINCT FROM f.positive_ratings AND c.owners IS NOT DISTINCT FROM f.owners
    AND c.average_playtime IS NOT DISTINCT FROM f.average_playtime
  GROUP BY app_id, scraped_at, price
  UNION ALL
  SELECT app_id, scraped_at, NULL, any_value(f.success_metric)
  FROM captures c JOIN features f USING (app_id, scraped_at)
  WHERE c.price IS NULL AND f.price IS NULL
    AND c.positive_ratings IS NOT DISTINCT FROM f.positive_ratings AND c.owners IS NOT DISTINCT FROM f.owners
    AND c.average_playtime IS NOT DISTINCT FROM f.average_playtime
  GROUP BY app_id, scraped_at
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(scraped_at)), date_trunc('month', max(scraped_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM scored
), standing AS (
  SELECT month, app_id, min(scraped_at) AS first_at, arg_max(struct_pack(p := price, s := success_metric), scraped_at) AS last
  FROM months JOIN scored ON scraped_at < month + INTERVAL 1 MONTH GROUP BY month, app_id
)
SELECT month, count(*) AS game_count, count(*) FILTER (first_at >= month) AS new_games, avg(last.p) AS avg_price,
       avg(CASE WHEN last.p = 0 THEN 1.0 ELSE 0.0 END) AS free_share, avg(last.s) AS avg_success
FROM standing GROUP BY month
