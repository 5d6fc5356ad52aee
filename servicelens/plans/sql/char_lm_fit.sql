WITH e AS (@eligible_changes@),
h AS (@build_change_history@),
base AS (
  SELECT h.change_number, h.result, h.features,
         regexp_replace(coalesce(h.description, ''), '[^A-Za-z0-9]', ' ', 'g') AS clean,
         e.assign_dept, e.coord_dept, e.logical_name, e.gl_number, e.category
  FROM h JOIN e USING (change_number)),
labels AS (
  SELECT 'risk' AS task, CASE WHEN result THEN 'true' ELSE 'false' END AS class, clean AS text, 2 AS ord FROM base
  UNION ALL SELECT 'assignment.group', assign_dept, clean, 2 FROM base WHERE assign_dept IS NOT NULL
  UNION ALL SELECT 'cordinator', coord_dept, clean, 2 FROM base WHERE coord_dept IS NOT NULL
  UNION ALL SELECT 'affected.item', logical_name, clean, 2 FROM base WHERE logical_name IS NOT NULL
  UNION ALL SELECT 'model', gl_number, clean, 2 FROM base WHERE gl_number IS NOT NULL
  UNION ALL SELECT 'category', category, clean, 2 FROM base WHERE category IS NOT NULL
  UNION ALL SELECT 'features', CASE WHEN result THEN 'true' ELSE 'false' END,
                   replace(array_to_string(list_transform(features, lambda t: t || ' '), ''), '/s', ' '), 1 FROM base),
ex AS (SELECT task, class, count(*) AS examples FROM labels GROUP BY ALL),
padded AS (SELECT task, class, ord, chr(65535) || text || chr(65535) AS p FROM labels),
pos AS (SELECT task, class, ord, p, unnest(range(2, length(p) + 1)) AS k FROM padded),
grams AS (
  SELECT task, class, '' AS context, substring(p, k, 1) AS symbol FROM pos
  UNION ALL
  SELECT task, class, substring(p, k - 1, 1), substring(p, k, 1) FROM pos WHERE ord = 2)
SELECT g.task, g.class, g.context, g.symbol, count(*) AS n, any_value(ex.examples) AS examples
FROM grams g JOIN ex USING (task, class) GROUP BY g.task, g.class, g.context, g.symbol
