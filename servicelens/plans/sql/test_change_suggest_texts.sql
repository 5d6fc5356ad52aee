-- Cleaned descriptions of the test changes, once per suggester task.
SELECT c.change_number AS request_seq, t.task,
       regexp_replace(coalesce(c.description, ''), '[^A-Za-z0-9]', ' ', 'g') AS text, 2 AS ord
FROM (@test_changes@) c,
     (VALUES ('assignment.group'), ('cordinator'), ('affected.item'), ('model'), ('category')) t(task)
