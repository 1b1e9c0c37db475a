SELECT release_year, COUNT(*) AS game_count, AVG(price) AS avg_price,
       AVG(CASE WHEN price = 0 THEN 1.0 ELSE 0.0 END) AS free_share, AVG(success_metric) AS avg_success
FROM (SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(substr(release_date, 1, 4) AS INTEGER)
                  WHEN regexp_full_match(release_date, '[0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec), [0-9]{4}')
                  THEN CAST(right(release_date, 4) AS INTEGER) END AS release_year, price, success_metric
      FROM current_features)
WHERE release_year IS NOT NULL GROUP BY release_year
