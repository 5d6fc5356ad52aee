WITH pairs AS (
  SELECT i.incident_id, c.change_number, c.latest_impl_end,
         CAST(i.open_time AS DATE) - CAST(c.latest_impl_end AS DATE) AS days
  FROM (@ingest_incident_tickets@) i JOIN (@eligible_changes@) c
    ON i.logical_name = c.logical_name AND c.latest_impl_end <= i.open_time)
SELECT incident_id, change_number, CAST(days AS INT) AS days FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY latest_impl_end DESC, change_number DESC) AS rn
  FROM pairs WHERE days <= 30)
WHERE rn = 1
