SELECT genre, price_tier, COUNT(*) AS game_count, AVG(success_metric) AS avg_success
FROM (SELECT DISTINCT app_id, genre FROM (SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')) gg JOIN current_features USING (app_id)
GROUP BY genre, price_tier
