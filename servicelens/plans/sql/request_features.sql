WITH p AS (@parse_api_requests@)
SELECT request_seq,
  list_filter([
    CASE WHEN category <> '' THEN 'Category ' || category END,
    CASE WHEN assign_group <> '' THEN 'AssignGroup ' || assign_group END,
    CASE WHEN coordinator <> '' THEN 'Coordinator ' || coordinator END,
    CASE WHEN risk <> '' THEN 'Risk ' || risk END,
    CASE WHEN priority <> '' THEN 'Priority ' || priority END,
    CASE WHEN gl <> '' THEN 'Gl ' || gl END,
    CASE WHEN logical_name <> '' THEN 'Logical ' || logical_name END,
    CASE WHEN service <> '' THEN 'Service ' || service END], lambda x: x IS NOT NULL) AS features
FROM p WHERE endpoint IN ('test', 'suggestWithCate')
