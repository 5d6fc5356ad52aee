SELECT change_id, CAST(coalesce(max(amount), 0) AS BIGINT) AS amount FROM change_incident_counts GROUP BY change_id
