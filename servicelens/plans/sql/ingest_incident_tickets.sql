SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY received_at DESC, owner_name DESC NULLS LAST,
    affected_item DESC NULLS LAST, logical_name DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST,
    subcategory DESC NULLS LAST, product_type DESC NULLS LAST, dept DESC NULLS LAST, issue_type_id DESC NULLS LAST,
    prod_spec_id DESC NULLS LAST, assignment DESC NULLS LAST, priority DESC NULLS LAST, sla_breach DESC NULLS LAST,
    open_time DESC NULLS LAST) AS rn
  FROM incident_tickets)
WHERE rn = 1
