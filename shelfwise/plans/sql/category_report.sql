SELECT category, COUNT(*) AS game_count, AVG(success_metric) AS avg_success FROM (
  SELECT DISTINCT app_id, category, success_metric FROM (
    SELECT app_id, trim(unnest(string_split(categories, ';')), ' ') AS category, success_metric
    FROM current_features WHERE categories IS NOT NULL)
  WHERE category <> '')
GROUP BY category
