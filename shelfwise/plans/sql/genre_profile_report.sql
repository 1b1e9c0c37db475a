SELECT genre, AVG(success_metric) AS avg_success, AVG(average_playtime) AS avg_playtime,
       AVG(positive_ratings) AS avg_positive_ratings, AVG(price) AS avg_price
FROM (SELECT trim(unnest(string_split(genres, ';')), ' ') AS genre, success_metric, average_playtime,
             positive_ratings, price
      FROM features
      WHERE success_metric IS NOT NULL AND average_playtime IS NOT NULL AND positive_ratings IS NOT NULL
        AND price IS NOT NULL AND genres IS NOT NULL)
WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG',
                'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')
GROUP BY genre ORDER BY genre
