SELECT * FROM (@change_history_full@)
