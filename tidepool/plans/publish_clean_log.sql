-- Relay lines with every marker removed.
SELECT file, line_no, replace(value, '<<<!>>>', '') AS value FROM log_lines WHERE starts_with(file, 'relay/')
