SELECT developer, COUNT(*) AS game_count, CAST(SUM(owners_numeric) AS BIGINT) AS total_owners FROM (
  SELECT DISTINCT app_id, developer, owners_numeric FROM (
    SELECT app_id, trim(unnest(string_split(developer, ';')), ' ') AS developer, owners_numeric
    FROM current_features WHERE developer IS NOT NULL)
  WHERE developer <> '')
GROUP BY developer ORDER BY total_owners DESC, developer LIMIT 20
