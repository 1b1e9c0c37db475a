WITH m AS (
  SELECT * FROM (VALUES (1, 'positive_ratings'), (2, 'negative_ratings'), (3, 'average_playtime'),
                        (4, 'median_playtime'), (5, 'price'), (6, 'owners_numeric'), (7, 'success_metric')) t(i, name)
),
long AS (
  SELECT app_id, 1 AS i, positive_ratings AS v FROM current_features
  UNION ALL SELECT app_id, 2, negative_ratings FROM current_features
  UNION ALL SELECT app_id, 3, average_playtime FROM current_features
  UNION ALL SELECT app_id, 4, median_playtime FROM current_features
  UNION ALL SELECT app_id, 5, price FROM current_features
  UNION ALL SELECT app_id, 6, CAST(owners_numeric AS DOUBLE) FROM current_features
  UNION ALL SELECT app_id, 7, success_metric FROM current_features
)
SELECT ma.name AS measure_a, mb.name AS measure_b,
       CASE WHEN COUNT(*) FILTER (WHERE x.v IS NOT NULL AND y.v IS NOT NULL) >= 2
             AND stddev_pop(CASE WHEN y.v IS NOT NULL THEN x.v END) * stddev_pop(CASE WHEN x.v IS NOT NULL THEN y.v END) > 0
            THEN covar_pop(x.v, y.v) / (stddev_pop(CASE WHEN y.v IS NOT NULL THEN x.v END)
                                        * stddev_pop(CASE WHEN x.v IS NOT NULL THEN y.v END)) END AS correlation,
       COUNT(*) FILTER (WHERE x.v IS NOT NULL AND y.v IS NOT NULL) AS pairs
FROM long x JOIN long y ON x.app_id = y.app_id AND x.i < y.i
JOIN m ma ON ma.i = x.i JOIN m mb ON mb.i = y.i
GROUP BY ma.name, mb.name, x.i, y.i
