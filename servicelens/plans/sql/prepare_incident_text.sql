SELECT DISTINCT incident_id, affected_item AS service,
       title || ' ' || description || ' ' AS text,
       CASE WHEN sla_breach IN ('t', 'T') THEN 1.0 ELSE 0.0 END AS label
FROM incident_tickets
