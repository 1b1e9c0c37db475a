WITH pairs AS (
  SELECT app_id, price, positive_ratings + negative_ratings AS ratings, scraped_at,
         lag(price) OVER w AS price_before, lag(positive_ratings + negative_ratings) OVER w AS ratings_before,
         lag(scraped_at) OVER w AS at_before
  FROM captures WINDOW w AS (PARTITION BY app_id ORDER BY scraped_at)
), moves AS (
  SELECT CASE WHEN price < price_before THEN 'cut' WHEN price > price_before THEN 'raised' ELSE 'same' END AS price_move,
         app_id, epoch_us(scraped_at) - epoch_us(at_before) AS micros, ratings - ratings_before AS gained
  FROM pairs
  WHERE price IS NOT NULL AND price_before IS NOT NULL AND ratings IS NOT NULL AND ratings_before IS NOT NULL
)
SELECT price_move, count(*) AS intervals, count(DISTINCT app_id) AS games, sum(micros) / 86400000000.0 AS days,
       sum(gained) / (sum(micros) / 86400000000.0) AS ratings_per_day
FROM moves GROUP BY price_move
