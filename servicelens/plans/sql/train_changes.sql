-- Change history rows drawn to the train part (ratio 0.8, seed 12345).
SELECT * FROM (@change_history_full@)
WHERE ('0x' || substr(md5('12345:train:' || change_number), 1, 8))::UBIGINT / 4294967296.0 < 0.8
