SELECT app_id, name, price, scraped_at, reason FROM (
  SELECT appid AS app_id, name, price, scraped_at,
         CASE WHEN copy_no > 1 THEN 'duplicate'
              WHEN appid IS NULL AND name IS NULL AND release_date IS NULL AND english IS NULL
                   AND developer IS NULL AND publisher IS NULL AND platforms IS NULL AND required_age IS NULL
                   AND categories IS NULL AND genres IS NULL AND user_tags IS NULL
                   AND NOT regexp_full_match(COALESCE(trim(achievements, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND NOT regexp_full_match(COALESCE(trim(positive_ratings, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND NOT regexp_full_match(COALESCE(trim(negative_ratings, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND NOT regexp_full_match(COALESCE(trim(average_playtime, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND NOT regexp_full_match(COALESCE(trim(median_playtime, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND owners IS NULL
                   AND NOT regexp_full_match(COALESCE(trim(price, ' '), ''), '[+-]?[0-9]+(\.[0-9]+)?')
                   AND scraped_at IS NULL THEN 'empty'
              WHEN appid IS NULL THEN 'no_key'
              WHEN name IS NULL THEN 'no_name' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY appid, name, release_date, english, developer, publisher,
                                     platforms, required_age, categories, genres, user_tags, achievements,
                                     positive_ratings, negative_ratings, average_playtime, median_playtime,
                                     owners, price, scraped_at) AS copy_no
        FROM game_listings)
) WHERE reason IS NOT NULL
