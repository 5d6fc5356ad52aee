WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM change_export_lines
           WHERE line <> 'NUMBER,CATEGORY,STATUS,DESCRIPTION,count_day_90'),
v AS (SELECT line_no,
        CASE WHEN f[1] IN ('', 'null') THEN NULL ELSE f[1] END AS change_number,
        CASE WHEN f[2] IN ('', 'null') THEN NULL ELSE f[2] END AS category,
        CASE WHEN f[3] IN ('', 'null') THEN NULL ELSE f[3] END AS status,
        CASE WHEN f[4] IN ('', 'null') THEN NULL ELSE f[4] END AS description,
        CASE WHEN f[5] IN ('', 'null') THEN NULL ELSE f[5] END AS count_day_90
      FROM s WHERE len(f) = 5)
SELECT *, CASE WHEN regexp_full_match(count_day_90, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND CAST(count_day_90 AS DOUBLE) > 0 THEN 1.0 ELSE 0.0 END AS label
FROM v
