SELECT has_achievements, COUNT(*) AS game_count, AVG(success_metric) AS avg_success,
       AVG(sentiment_score) AS avg_sentiment
FROM current_features GROUP BY has_achievements
