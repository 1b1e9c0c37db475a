SELECT (SELECT COUNT(*) FROM game_listings) AS total_rows,
       (SELECT COUNT(*) FROM game_listings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_listings)) AS exact_copies,
       (SELECT COUNT(*) FROM game_listings WHERE COLUMNS(*) IS NULL) AS empty_rows,
       (SELECT COUNT(*) FROM game_listings WHERE appid IS NULL) AS null_key_rows,
       (SELECT COUNT(DISTINCT appid) FROM game_listings) AS distinct_apps,
       (SELECT COUNT(*) FROM (SELECT appid FROM game_listings WHERE appid IS NOT NULL GROUP BY appid
                              HAVING COUNT(DISTINCT scraped_at) >= 2)) AS multi_capture_apps,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM game_listings)
                              GROUP BY appid, trim(name, ' '), trim(release_date, ' '), english,
                                  trim(developer, ' '), trim(publisher, ' '), trim(platforms, ' '), required_age,
                                  trim(categories, ' '), trim(genres, ' '), trim(user_tags, ' '), trim(achievements, ' '),
                                  trim(positive_ratings, ' '), trim(negative_ratings, ' '), trim(average_playtime, ' '),
                                  trim(median_playtime, ' '), trim(owners, ' '), trim(price, ' '), scraped_at
                              HAVING COUNT(*) > 1)) AS padded_copies
