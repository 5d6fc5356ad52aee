-- Cleaned descriptions of the test changes, shaped like request texts for the risk model.
SELECT change_number AS request_seq, 'risk' AS task,
       regexp_replace(coalesce(description, ''), '[^A-Za-z0-9]', ' ', 'g') AS text, 2 AS ord
FROM (@test_changes@)
