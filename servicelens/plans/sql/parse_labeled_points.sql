WITH s AS (SELECT line_no, string_split(line, ',') AS p FROM point_lines),
t AS (SELECT line_no, p, CASE WHEN len(p) = 2
        THEN string_split_regex(regexp_replace(p[2], '^ +| +$', '', 'g'), ' +') END AS fs FROM s),
ok AS (SELECT * FROM t
       WHERE len(p) = 2 AND len(fs) = 8
         AND regexp_full_match(p[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         AND list_bool_and(list_transform(fs, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))))
SELECT line_no, CAST(p[1] AS DOUBLE) AS label, list_transform(fs, lambda x: CAST(x AS DOUBLE)) AS features
FROM ok
WHERE isfinite(CAST(p[1] AS DOUBLE))
  AND list_bool_and(list_transform(fs, lambda x: isfinite(CAST(x AS DOUBLE))))
