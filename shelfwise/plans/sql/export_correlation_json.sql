SELECT run_id, label, arg_max(value, line_no) AS value FROM (
  SELECT run_id, line_no, regexp_replace(p[1], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS label,
         CAST(regexp_replace(p[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS DOUBLE) AS value
  FROM (SELECT run_id, line_no, string_split(regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), ':') AS p FROM report_lines WHERE report = 'correlation')
  WHERE len(p) >= 2
    AND regexp_full_match(regexp_replace(p[2], '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'))
GROUP BY run_id, label
