SELECT run_id, line_no, string_split(s, chr(9))[1] AS key, CAST(string_split(s, chr(9))[2] AS DOUBLE) AS value
FROM (SELECT run_id, line_no, regexp_replace(line, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS s FROM report_lines WHERE report = 'tier')
WHERE len(string_split(s, chr(9))) = 2 AND regexp_full_match(string_split(s, chr(9))[2], '[+-]?[0-9]+(\.[0-9]+)?')
