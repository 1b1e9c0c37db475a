SELECT genre, COUNT(*) FILTER (WHERE positive_ratings IS NOT NULL AND success_metric IS NOT NULL) AS row_count,
       COALESCE(CASE WHEN stddev_pop(p) * stddev_pop(s) > 0 THEN covar_pop(p, s) / (stddev_pop(p) * stddev_pop(s)) END, 0.0) AS correlation
FROM (SELECT genre, positive_ratings, success_metric,
             CASE WHEN positive_ratings IS NOT NULL AND success_metric IS NOT NULL THEN positive_ratings END AS p,
             CASE WHEN positive_ratings IS NOT NULL AND success_metric IS NOT NULL THEN success_metric END AS s
      FROM (SELECT DISTINCT app_id, genre FROM (SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')) gg JOIN current_features USING (app_id))
GROUP BY genre
