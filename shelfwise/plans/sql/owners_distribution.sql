SELECT owners_numeric, COUNT(*) AS game_count, AVG(success_metric) AS avg_success
FROM current_features GROUP BY owners_numeric
