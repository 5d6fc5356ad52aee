SELECT service, count(*) FILTER (WHERE label = 1) AS positive, count(*) FILTER (WHERE label = 0) AS negative,
       count(*) AS total
FROM (@prepare_incident_text@) GROUP BY service
