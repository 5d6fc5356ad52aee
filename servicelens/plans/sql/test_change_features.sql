-- Attribute tokens of the test changes, shaped like request tokens.
SELECT change_number AS request_seq, features FROM (@test_changes@)
