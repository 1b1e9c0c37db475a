SELECT price_tier, feature, correlation FROM (
  SELECT price_tier,
    COALESCE(CASE WHEN stddev_pop(p) * stddev_pop(s) > 0 THEN covar_pop(p, s) / (stddev_pop(p) * stddev_pop(s)) END, 0.0) AS positive_ratings,
    COALESCE(CASE WHEN stddev_pop(n) * stddev_pop(s) > 0 THEN covar_pop(n, s) / (stddev_pop(n) * stddev_pop(s)) END, 0.0) AS negative_ratings,
    COALESCE(CASE WHEN stddev_pop(e) * stddev_pop(s) > 0 THEN covar_pop(e, s) / (stddev_pop(e) * stddev_pop(s)) END, 0.0) AS sentiment_score
  FROM (SELECT price_tier,
               CASE WHEN ok THEN positive_ratings END AS p, CASE WHEN ok THEN negative_ratings END AS n,
               CASE WHEN ok THEN sentiment_score END AS e, CASE WHEN ok THEN success_metric END AS s
        FROM (SELECT *, positive_ratings IS NOT NULL AND negative_ratings IS NOT NULL AND sentiment_score IS NOT NULL
                        AND success_metric IS NOT NULL AS ok FROM features))
  GROUP BY price_tier
) UNPIVOT (correlation FOR feature IN (positive_ratings, negative_ratings, sentiment_score))
