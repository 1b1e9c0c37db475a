SELECT platform, COUNT(*) AS game_count, AVG(success_metric) AS avg_success, AVG(price) AS avg_price FROM (
  SELECT DISTINCT app_id, platform, success_metric, price FROM (
    SELECT app_id, trim(unnest(string_split(platforms, ';')), ' ') AS platform, success_metric, price
    FROM current_features WHERE platforms IS NOT NULL)
  WHERE platform <> '')
GROUP BY platform
