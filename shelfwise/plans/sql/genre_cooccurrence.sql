WITH g AS (SELECT DISTINCT app_id, genre FROM (
             SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features
             WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent'))
SELECT a.genre AS genre_a, b.genre AS genre_b, COUNT(*) AS game_count, AVG(f.success_metric) AS avg_success
FROM g a JOIN g b ON a.app_id = b.app_id AND a.genre < b.genre JOIN current_features f ON f.app_id = a.app_id
GROUP BY a.genre, b.genre
