WITH k AS (SELECT * FROM features WHERE positive_ratings IS NOT NULL AND negative_ratings IS NOT NULL
                                   AND sentiment_score IS NOT NULL AND success_metric IS NOT NULL)
SELECT 'positive_ratings' AS feature,
       COALESCE((SELECT CASE WHEN stddev_pop(positive_ratings) * stddev_pop(success_metric) > 0 THEN covar_pop(positive_ratings, success_metric) / (stddev_pop(positive_ratings) * stddev_pop(success_metric)) END FROM k), 0.0) AS correlation
UNION ALL
SELECT 'negative_ratings',
       COALESCE((SELECT CASE WHEN stddev_pop(negative_ratings) * stddev_pop(success_metric) > 0 THEN covar_pop(negative_ratings, success_metric) / (stddev_pop(negative_ratings) * stddev_pop(success_metric)) END FROM k), 0.0)
UNION ALL
SELECT 'sentiment_score',
       COALESCE((SELECT CASE WHEN stddev_pop(sentiment_score) * stddev_pop(success_metric) > 0 THEN covar_pop(sentiment_score, success_metric) / (stddev_pop(sentiment_score) * stddev_pop(success_metric)) END FROM k), 0.0)
