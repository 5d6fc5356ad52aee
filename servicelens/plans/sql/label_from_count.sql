SELECT count_day_90 AS count_text, any_value(label) AS label, count(*) AS rows
FROM (@parse_change_export@) GROUP BY count_day_90
