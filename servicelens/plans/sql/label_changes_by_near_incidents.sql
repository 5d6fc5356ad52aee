WITH h AS (@build_change_history@), n AS (@incidents_near_change@)
SELECT h.change_number, h.features, coalesce(n.amount, 0) > 0 AS result,
       CAST(coalesce(n.amount, 0) AS BIGINT) AS amount
FROM h LEFT JOIN n USING (change_number)
