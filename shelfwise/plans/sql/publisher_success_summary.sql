SELECT publisher, COUNT(*) AS game_count, AVG(success_metric) AS avg_success,
       AVG(CASE WHEN price = 0 THEN 1.0 ELSE 0.0 END) AS free_share, CAST(SUM(owners_numeric) AS BIGINT) AS total_owners
FROM current_features WHERE publisher IS NOT NULL GROUP BY publisher
