SELECT c.* EXCLUDE (rn),
       CASE WHEN price = 0 THEN 'Free' WHEN price > 0 AND price <= 10 THEN 'Low'
            WHEN price > 10 AND price <= 30 THEN 'Medium' ELSE 'High' END AS price_tier,
       CASE WHEN b.hi = b.lo THEN 0.5 ELSE (COALESCE(price, 0.0) - b.lo) / (b.hi - b.lo) END AS price_scaled,
       positive_ratings + negative_ratings AS total_ratings,
       CASE WHEN positive_ratings + negative_ratings > 0
            THEN positive_ratings / (positive_ratings + negative_ratings) END AS sentiment_score,
       CASE WHEN achievements > 0 THEN 1 ELSE 0 END AS has_achievements,
       CAST(COALESCE(CASE WHEN regexp_full_match(split_part(replace(owners, ',', ''), '-', 1), '[0-9]+')
                      AND regexp_full_match(split_part(replace(owners, ',', ''), '-', 2), '[0-9]+')
                     THEN (CAST(split_part(replace(owners, ',', ''), '-', 1) AS HUGEINT)
                           + CAST(split_part(replace(owners, ',', ''), '-', 2) AS HUGEINT)) // 2 END, 0) AS BIGINT)
         AS owners_numeric,
       positive_ratings * 0.5 + average_playtime * 0.3
         + CAST(COALESCE(CASE WHEN regexp_full_match(split_part(replace(owners, ',', ''), '-', 1), '[0-9]+')
                      AND regexp_full_match(split_part(replace(owners, ',', ''), '-', 2), '[0-9]+')
                     THEN (CAST(split_part(replace(owners, ',', ''), '-', 1) AS HUGEINT)
                           + CAST(split_part(replace(owners, ',', ''), '-', 2) AS HUGEINT)) // 2 END, 0) AS BIGINT) * 0.2
         AS success_metric
FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id
                               ORDER BY scraped_at DESC NULLS LAST, positive_ratings DESC NULLS LAST,
                                        name ASC,
                                        release_date ASC NULLS FIRST, english ASC NULLS FIRST, developer ASC NULLS FIRST, publisher ASC NULLS FIRST, platforms ASC NULLS FIRST, required_age ASC NULLS FIRST, categories ASC NULLS FIRST, genres ASC NULLS FIRST, user_tags ASC NULLS FIRST, achievements ASC NULLS FIRST, negative_ratings ASC NULLS FIRST, average_playtime ASC NULLS FIRST, median_playtime ASC NULLS FIRST, owners ASC NULLS FIRST, price ASC NULLS FIRST) AS rn
  FROM clean
) c,
(SELECT MIN(COALESCE(price, 0.0)) AS lo, MAX(COALESCE(price, 0.0)) AS hi FROM (
   SELECT price, row_number() OVER (PARTITION BY app_id
                                    ORDER BY scraped_at DESC NULLS LAST, positive_ratings DESC NULLS LAST,
                                             name ASC,
                                        release_date ASC NULLS FIRST, english ASC NULLS FIRST, developer ASC NULLS FIRST, publisher ASC NULLS FIRST, platforms ASC NULLS FIRST, required_age ASC NULLS FIRST, categories ASC NULLS FIRST, genres ASC NULLS FIRST, user_tags ASC NULLS FIRST, achievements ASC NULLS FIRST, negative_ratings ASC NULLS FIRST, average_playtime ASC NULLS FIRST, median_playtime ASC NULLS FIRST, owners ASC NULLS FIRST, price ASC NULLS FIRST) AS rn
   FROM clean) WHERE rn = 1) b
WHERE c.rn = 1
