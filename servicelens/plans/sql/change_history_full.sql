WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
    FROM change_records WHERE status = 'closed' AND category <> 'KM Document') WHERE rn = 1
), c AS (
  SELECT change_id, coalesce(max(amount), 0) AS amount FROM change_incident_counts GROUP BY change_id
)
SELECT e.change_number,
       list_filter([
         CASE WHEN category IS NOT NULL THEN 'Category ' || category END,
         CASE WHEN assign_dept IS NOT NULL THEN 'AssignGroup ' || assign_dept END,
         CASE WHEN coord_dept IS NOT NULL THEN 'Coordinator ' || coord_dept END,
         CASE WHEN risk_assessment IS NOT NULL THEN 'Risk ' || risk_assessment END,
         CASE WHEN gl_number IS NOT NULL THEN 'Gl ' || gl_number END,
         CASE WHEN logical_name IS NOT NULL THEN 'Logical ' || logical_name END], lambda x: x IS NOT NULL) AS features,
       c.change_id IS NOT NULL AS result,
       CAST(coalesce(c.amount, 0) AS BIGINT) AS amount,
       e.description
FROM e LEFT JOIN c ON e.change_number = c.change_id
