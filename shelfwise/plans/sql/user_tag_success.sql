SELECT tag, COUNT(*) AS game_count, AVG(success_metric) AS avg_success FROM (
  SELECT DISTINCT app_id, tag, success_metric FROM (
    SELECT app_id, trim(unnest(string_split(user_tags, ';')), ' ') AS tag, success_metric FROM current_features
    WHERE user_tags IS NOT NULL)
  WHERE tag <> '')
GROUP BY tag
