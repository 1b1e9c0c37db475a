WITH t AS (SELECT CASE WHEN price = 0 THEN 1 ELSE 0 END AS y,
                  CASE WHEN contains(COALESCE(genres, ''), 'Free to Play') THEN 1 ELSE 0 END AS p
           FROM features WHERE substr(md5('42:' || CAST(app_id AS VARCHAR)), 1, 4) >= 'cccd'),
c AS (SELECT COUNT(*) AS n,
             CAST(COUNT(*) FILTER (WHERE y = 1 AND p = 1) AS DOUBLE) AS tp,
             CAST(COUNT(*) FILTER (WHERE y = 0 AND p = 1) AS DOUBLE) AS fp,
             CAST(COUNT(*) FILTER (WHERE y = 1 AND p = 0) AS DOUBLE) AS fn,
             CAST(COUNT(*) FILTER (WHERE y = 0 AND p = 0) AS DOUBLE) AS tn FROM t)
SELECT n AS test_rows, (tp + tn) / n AS accuracy,
       ((tp + fn) * CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END
        + (tn + fp) * CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END) / n AS weighted_f1,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS positive_f1,
       CASE WHEN (tp + fn) * (tn + fp) > 0 THEN (tp * tn + 0.5 * (tp * fp + fn * tn)) / ((tp + fn) * (tn + fp)) END AS auroc
FROM c
