SELECT incident_id, service, text, label,
       CASE WHEN ('0x' || substr(md5('12345:split:' || k), 1, 8))::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS side
FROM (@prepared_keys@)
