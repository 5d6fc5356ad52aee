SELECT line_no, line, 'not twelve fields with a decimal label' AS reason FROM incident_export_lines
WHERE line_no NOT IN (SELECT line_no FROM (@parse_incident_export@))
