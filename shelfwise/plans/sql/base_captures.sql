SELECT * EXCLUDE (rn)
FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id, scraped_at 
                               ORDER BY positive_ratings DESC NULLS LAST, name, release_date ASC NULLS FIRST, english ASC NULLS FIRST, developer ASC NULLS FIRST, publisher ASC NULLS FIRST, platforms ASC NULLS FIRST, required_age ASC NULLS FIRST, categories ASC NULLS FIRST, genres ASC NULLS FIRST, user_tags ASC NULLS FIRST, achievements ASC NULLS FIRST, negative_ratings ASC NULLS FIRST, average_playtime ASC NULLS FIRST, median_playtime ASC NULLS FIRST, owners ASC NULLS FIRST, price ASC NULLS FIRST) AS rn
  FROM clean WHERE scraped_at IS NOT NULL)
WHERE rn = 1
