SELECT line_no, line, 'not five comma-separated fields' AS reason FROM change_export_lines
WHERE line <> 'NUMBER,CATEGORY,STATUS,DESCRIPTION,count_day_90'
  AND line_no NOT IN (SELECT line_no FROM (@parse_change_export@))
