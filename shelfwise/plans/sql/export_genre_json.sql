SELECT run_id, line_no, string_split(s, chr(9))[1] AS genre,
       CAST(v[1] AS DOUBLE) AS success_metric, CAST(v[2] AS DOUBLE) AS average_playtime,
       CAST(v[3] AS DOUBLE) AS positive_ratings, CAST(v[4] AS DOUBLE) AS avg_price
FROM (SELECT run_id, line_no, s, string_split(string_split(s, chr(9))[2], ',') AS v
      FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS s FROM report_lines WHERE report = 'genre')
      WHERE len(string_split(s, chr(9))) = 2)
WHERE len(v) = 4 AND list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))
