WITH p AS (@prepared_keys@),
c AS (SELECT service, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label <> 1) AS n_neg
      FROM p GROUP BY service)
SELECT p.incident_id, p.service, p.text, p.label,
       CASE WHEN least(n_pos, n_neg) > 0 AND (
              (CASE WHEN n_pos = n_neg THEN TRUE WHEN n_pos < n_neg THEN p.label = 1 ELSE p.label <> 1 END)
              OR ('0x' || substr(md5('12345:balance:' || p.k), 1, 8))::UBIGINT / 4294967296.0
                 < least(n_pos, n_neg) / greatest(n_pos, n_neg))
            THEN 'balanced' ELSE 'leftover' END AS side,
       p.k
FROM p JOIN c USING (service)
