SELECT description AS text, label FROM (@parse_change_export@)
