SELECT run_id, line_no, report, line FROM report_lines r
WHERE NOT EXISTS (
  SELECT 1 FROM (
    SELECT run_id, line_no FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS s FROM report_lines WHERE report = 'tier')
    WHERE len(string_split(s, chr(9))) = 2 AND regexp_full_match(string_split(s, chr(9))[2], '[+-]?[0-9]+(\.[0-9]+)?')
    UNION ALL
    SELECT run_id, line_no FROM (
      SELECT run_id, line_no, string_split(string_split(s, chr(9))[2], ',') AS v
      FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS s FROM report_lines WHERE report = 'genre')
      WHERE len(string_split(s, chr(9))) = 2)
    WHERE len(v) = 4 AND list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?')))
    UNION ALL
    SELECT run_id, line_no FROM (SELECT run_id, line_no, string_split(regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), ':') AS p FROM report_lines WHERE report = 'correlation')
    WHERE len(p) >= 2
      AND regexp_full_match(regexp_replace(p[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
  ) a WHERE a.run_id = r.run_id AND a.line_no = r.line_no)
