WITH s AS (@balanced_split@),
z AS (SELECT service, split, count(*) AS side_rows FROM s GROUP BY ALL)
SELECT s.incident_id, s.service, s.text, s.label, s.split
FROM s JOIN z USING (service, split)
WHERE ('0x' || substr(md5('12345:cap:' || s.k), 1, 8))::UBIGINT / 4294967296.0
      < least(1.0, CASE WHEN s.split = 'train' THEN 5000 ELSE 2000 END / z.side_rows)
