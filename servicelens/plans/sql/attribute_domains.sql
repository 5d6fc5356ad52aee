WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
                 FROM change_records WHERE status = 'closed' AND category <> 'KM Document') WHERE rn = 1),
v AS (
  SELECT 'assignment.group' AS attribute, assign_dept AS value FROM e
  UNION ALL SELECT 'cordinator', coord_dept FROM e
  UNION ALL SELECT 'affected.item', logical_name FROM e
  UNION ALL SELECT 'model', gl_number FROM e
  UNION ALL SELECT 'category', category FROM e),
c AS (SELECT attribute, value, count(*) AS n_changes FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, value, count(*) OVER (PARTITION BY attribute) AS n_values, n_changes FROM c
