WITH rows AS (SELECT DISTINCT * FROM clean),
vocab AS (
  SELECT DISTINCT tag FROM (SELECT unnest(string_split(genres, ';')) AS tag FROM clean WHERE genres IS NOT NULL)
  WHERE tag <> ''
)
SELECT r.app_id, r.scraped_at, v.tag, CASE WHEN contains(r.genres, v.tag) THEN 1 ELSE 0 END AS flag
FROM rows r CROSS JOIN vocab v
