SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS captures, COUNT(DISTINCT app_id) AS games
FROM clean WHERE scraped_at IS NOT NULL GROUP BY 1
