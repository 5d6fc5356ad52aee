-- Change history rows left for testing.
SELECT * FROM (@change_history_full@)
WHERE ('0x' || substr(md5('12345:train:' || change_number), 1, 8))::UBIGINT / 4294967296.0 >= 0.8
