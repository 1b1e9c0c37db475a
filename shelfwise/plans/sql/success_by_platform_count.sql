SELECT CAST(CASE WHEN platforms IS NOT NULL THEN len(string_split(platforms, ';')) END AS INTEGER) AS num_platforms,
       COUNT(*) AS game_count, AVG(success_metric) AS avg_success
FROM current_features GROUP BY 1
