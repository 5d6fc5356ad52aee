SELECT sla_breach AS flag, CASE WHEN sla_breach IN ('t', 'T') THEN 1.0 ELSE 0.0 END AS label, count(*) AS rows
FROM incident_tickets GROUP BY sla_breach
