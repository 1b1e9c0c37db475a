SELECT (SELECT COUNT(*) FROM clean) AS row_count,
       CAST(26 + (SELECT COUNT(DISTINCT tag) FROM (
                   SELECT unnest(string_split(genres, ';')) AS tag FROM clean WHERE genres IS NOT NULL)
                  WHERE tag <> '') AS INTEGER) AS column_count
