SELECT genre, app_id, CASE WHEN n = 1 THEN 0.0 ELSE (rk - 1) / (n - 1) END AS percentile FROM (
  SELECT genre, app_id, rank() OVER (PARTITION BY genre ORDER BY success_metric) AS rk,
         COUNT(*) OVER (PARTITION BY genre) AS n
  FROM (SELECT DISTINCT app_id, genre FROM (SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')) gg JOIN current_features USING (app_id) WHERE success_metric IS NOT NULL)
