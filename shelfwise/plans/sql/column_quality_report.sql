SELECT 'appid' AS column_name, COUNT(*) FILTER (WHERE appid IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'name' AS column_name, COUNT(*) FILTER (WHERE name IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(name, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'release_date' AS column_name, COUNT(*) FILTER (WHERE release_date IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(release_date, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'english' AS column_name, COUNT(*) FILTER (WHERE english IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'developer' AS column_name, COUNT(*) FILTER (WHERE developer IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(developer, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'publisher' AS column_name, COUNT(*) FILTER (WHERE publisher IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(publisher, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'platforms' AS column_name, COUNT(*) FILTER (WHERE platforms IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(platforms, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'required_age' AS column_name, COUNT(*) FILTER (WHERE required_age IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'categories' AS column_name, COUNT(*) FILTER (WHERE categories IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(categories, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'genres' AS column_name, COUNT(*) FILTER (WHERE genres IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(genres, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'user_tags' AS column_name, COUNT(*) FILTER (WHERE user_tags IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(user_tags, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'achievements' AS column_name, COUNT(*) FILTER (WHERE achievements IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(achievements, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(achievements, ' ') <> '' AND NOT regexp_full_match(trim(achievements, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'positive_ratings' AS column_name, COUNT(*) FILTER (WHERE positive_ratings IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(positive_ratings, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(positive_ratings, ' ') <> '' AND NOT regexp_full_match(trim(positive_ratings, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'negative_ratings' AS column_name, COUNT(*) FILTER (WHERE negative_ratings IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(negative_ratings, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(negative_ratings, ' ') <> '' AND NOT regexp_full_match(trim(negative_ratings, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'average_playtime' AS column_name, COUNT(*) FILTER (WHERE average_playtime IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(average_playtime, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(average_playtime, ' ') <> '' AND NOT regexp_full_match(trim(average_playtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'median_playtime' AS column_name, COUNT(*) FILTER (WHERE median_playtime IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(median_playtime, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(median_playtime, ' ') <> '' AND NOT regexp_full_match(trim(median_playtime, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'owners' AS column_name, COUNT(*) FILTER (WHERE owners IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(owners, ' ') = '') AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'price' AS column_name, COUNT(*) FILTER (WHERE price IS NULL) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE trim(price, ' ') = '') AS BIGINT) AS blank_rows, CAST(COUNT(*) FILTER (WHERE trim(price, ' ') <> '' AND NOT regexp_full_match(trim(price, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) AS BIGINT) AS unparseable_rows
FROM game_listings
UNION ALL
SELECT 'scraped_at' AS column_name, COUNT(*) FILTER (WHERE scraped_at IS NULL) AS null_rows,
       CAST(0 AS BIGINT) AS blank_rows, CAST(CAST(NULL AS BIGINT) AS BIGINT) AS unparseable_rows
FROM game_listings
