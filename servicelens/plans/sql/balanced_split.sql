SELECT incident_id, service, text, label,
       CASE WHEN side = 'balanced' AND ('0x' || substr(md5('12345:train:' || k), 1, 8))::UBIGINT / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split, k
FROM (@balance_classes@)
