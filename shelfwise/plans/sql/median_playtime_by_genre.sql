SELECT genre, MAX(n) AS games,
       MIN(average_playtime) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1,
       MIN(average_playtime) FILTER (WHERE rn >= ceil(0.5 * n)) AS median,
       MIN(average_playtime) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3
FROM (SELECT genre, average_playtime, row_number() OVER (PARTITION BY genre ORDER BY average_playtime) AS rn,
             COUNT(*) OVER (PARTITION BY genre) AS n
      FROM (SELECT DISTINCT app_id, genre FROM (SELECT app_id, trim(unnest(string_split(genres, ';')), ' ') AS genre FROM current_features WHERE genres IS NOT NULL) WHERE genre IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG', 'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')) gg JOIN current_features USING (app_id) WHERE average_playtime IS NOT NULL)
GROUP BY genre
