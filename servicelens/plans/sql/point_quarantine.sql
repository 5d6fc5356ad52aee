SELECT line_no, line, 'not a label and the expected number of finite features' AS reason FROM point_lines
WHERE line_no NOT IN (SELECT line_no FROM (@parse_labeled_points@))
