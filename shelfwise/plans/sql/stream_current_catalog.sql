SELECT app_id, name, release_date, english, developer, publisher, platforms, required_age, categories, genres,
       user_tags, achievements, positive_ratings, negative_ratings, average_playtime, median_playtime, owners,
       price, scraped_at
FROM current_features
