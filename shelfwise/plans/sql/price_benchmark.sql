WITH games AS (
  SELECT app_id, price, success_metric,
         array_to_string(list_sort(list_distinct(list_filter(list_transform(string_split(genres, ';'), lambda g: trim(g, ' ')),
           lambda g: g IN ('Action', 'Adventure', 'Casual', 'Early Access', 'Gore', 'Indie', 'Massively Multiplayer', 'RPG',
                      'Racing', 'Simulation', 'Sports', 'Strategy', 'Violent')))), ';') AS genre_mix
  FROM current_features WHERE price > 0
), typical AS (
  SELECT genre_mix, median(success_metric) AS middle FROM games WHERE genre_mix != '' GROUP BY genre_mix
), peers AS (
  SELECT genre_mix, count(*) AS peer_count, median(price) AS peer_price
  FROM games JOIN typical USING (genre_mix) WHERE success_metric >= middle GROUP BY genre_mix
)
SELECT app_id, genre_mix, price, coalesce(peer_count, 0) AS peer_count, peer_price, price - peer_price AS price_gap
FROM games LEFT JOIN peers USING (genre_mix) WHERE genre_mix != ''
