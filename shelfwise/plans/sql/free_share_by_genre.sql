SELECT genre, COUNT(*) AS game_count, COUNT(*) FILTER (WHERE price = 0) AS free_count,
       COUNT(*) FILTER (WHERE price = 0) / COUNT(*) AS free_share
FROM (SELECT DISTINCT rid, genre, price FROM (
        SELECT rid, trim(unnest(string_split(genres, ';')), ' ') AS genre, price
        FROM (SELECT row_number() OVER () AS rid, genres, price FROM features WHERE genres IS NOT NULL))
      WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer',
                      'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent'))
GROUP BY genre
