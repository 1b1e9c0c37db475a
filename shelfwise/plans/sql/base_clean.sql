SELECT app_id, NULLIF(name, '') AS name, NULLIF(release_date, '') AS release_date, english,
       NULLIF(developer, '') AS developer, NULLIF(publisher, '') AS publisher,
       NULLIF(platforms, '') AS platforms, required_age, NULLIF(categories, '') AS categories,
       NULLIF(genres, '') AS genres, NULLIF(user_tags, '') AS user_tags, achievements,
       positive_ratings, negative_ratings, average_playtime, median_playtime,
       NULLIF(owners, '') AS owners, price, scraped_at
FROM (
  SELECT appid AS app_id, trim(name, ' ') AS name, trim(release_date, ' ') AS release_date, english,
         trim(developer, ' ') AS developer, trim(publisher, ' ') AS publisher,
         trim(platforms, ' ') AS platforms, required_age, trim(categories, ' ') AS categories,
         trim(genres, ' ') AS genres, trim(user_tags, ' ') AS user_tags,
         CASE WHEN regexp_full_match(trim(achievements, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trunc(CAST(trim(achievements, ' ') AS DOUBLE)) AS BIGINT) END AS achievements,
         CASE WHEN regexp_full_match(trim(positive_ratings, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(positive_ratings, ' ') AS DOUBLE) END AS positive_ratings,
         CASE WHEN regexp_full_match(trim(negative_ratings, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(negative_ratings, ' ') AS DOUBLE) END AS negative_ratings,
         CASE WHEN regexp_full_match(trim(average_playtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(average_playtime, ' ') AS DOUBLE) END AS average_playtime,
         CASE WHEN regexp_full_match(trim(median_playtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(median_playtime, ' ') AS DOUBLE) END AS median_playtime,
         trim(owners, ' ') AS owners,
         CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(price, ' ') AS DOUBLE) END AS price,
         scraped_at
  FROM (SELECT DISTINCT * FROM game_listings)
) t
WHERE app_id IS NOT NULL AND name IS NOT NULL
