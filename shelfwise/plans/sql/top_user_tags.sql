SELECT tag, COUNT(*) AS game_count FROM (
  SELECT DISTINCT app_id, tag FROM (
    SELECT app_id, trim(unnest(string_split(user_tags, ';')), ' ') AS tag FROM current_features
    WHERE user_tags IS NOT NULL)
  WHERE tag <> '')
GROUP BY tag ORDER BY game_count DESC, tag LIMIT 20
