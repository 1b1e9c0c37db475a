SELECT tag, COUNT(*) AS row_count FROM (
  SELECT DISTINCT rid, tag FROM (
    SELECT rid, unnest(string_split(genres, ';')) AS tag
    FROM (SELECT row_number() OVER () AS rid, genres FROM clean WHERE genres IS NOT NULL)
  )
) WHERE tag <> '' GROUP BY tag
