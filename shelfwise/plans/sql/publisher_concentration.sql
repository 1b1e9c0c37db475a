WITH c AS (SELECT publisher, COUNT(*) AS n FROM current_features WHERE publisher IS NOT NULL GROUP BY publisher),
     t AS (SELECT SUM(n) AS total FROM c)
SELECT (SELECT COUNT(*) FROM c) AS publishers,
       (SELECT SUM(n) FROM (SELECT n FROM c ORDER BY n DESC, publisher LIMIT 10)) / (SELECT total FROM t) AS top_ten_share,
       (SELECT SUM(CAST(n AS DOUBLE) * n) FROM c) / ((SELECT CAST(total AS DOUBLE) FROM t) * (SELECT total FROM t)) AS hhi
