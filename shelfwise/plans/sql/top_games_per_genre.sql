SELECT genre, CAST(rnk AS INTEGER) AS rank, app_id, name, success_metric FROM (
  SELECT genre, app_id, name, success_metric,
         row_number() OVER (PARTITION BY genre ORDER BY success_metric DESC, app_id) AS rnk
  FROM (SELECT DISTINCT app_id, genre FROM (SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')) gg JOIN current_features USING (app_id) WHERE success_metric IS NOT NULL)
WHERE rnk <= 10
