WITH s AS (SELECT line_no, string_split(line, chr(9)) AS f FROM incident_export_lines)
SELECT line_no, f[1] AS incident_id, f[2] AS owner_name, f[3] AS affected_item, f[4] AS logical_name,
       f[5] AS title, f[6] AS subcategory, f[7] AS product_type, f[8] AS dept, f[9] AS issue_type_id,
       f[10] AS prod_spec_id, f[11] AS assignment, CAST(f[12] AS DOUBLE) AS label
FROM s
WHERE len(f) = 12 AND regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
