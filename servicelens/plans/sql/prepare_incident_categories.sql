SELECT DISTINCT incident_id,
  CASE WHEN logical_name IS NULL OR logical_name = '' THEN 'N/A' ELSE logical_name END AS logical_name,
  CASE WHEN subcategory IS NULL OR subcategory = '' THEN 'N/A' ELSE subcategory END AS subcategory,
  CASE WHEN product_type IS NULL OR product_type = '' THEN 'N/A' ELSE product_type END AS product_type,
  CASE WHEN dept IS NULL OR dept = '' THEN 'N/A' ELSE dept END AS dept,
  CASE WHEN issue_type_id IS NULL OR issue_type_id = '' THEN 'N/A' ELSE issue_type_id END AS issue_type_id,
  CASE WHEN prod_spec_id IS NULL OR prod_spec_id = '' THEN 'N/A' ELSE prod_spec_id END AS prod_spec_id,
  CASE WHEN assignment IS NULL OR assignment = '' THEN 'N/A' ELSE assignment END AS assignment,
  CASE WHEN sla_breach IN ('t', 'T') THEN 1.0 ELSE 0.0 END AS label
FROM incident_tickets
