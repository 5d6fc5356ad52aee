WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
                 FROM change_records WHERE status = 'closed' AND category <> 'KM Document') WHERE rn = 1)
SELECT e.change_number, count(DISTINCT i.incident_id) AS amount
FROM e JOIN incident_tickets i ON i.logical_name = e.logical_name
WHERE e.latest_impl_end IS NOT NULL
  AND date_diff('day', CAST(e.latest_impl_end AS DATE), CAST(i.open_time AS DATE)) BETWEEN 0 AND 30
GROUP BY e.change_number
