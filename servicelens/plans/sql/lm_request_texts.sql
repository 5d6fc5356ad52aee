-- Texts to score per request and task: descriptions and attribute tokens of impact and
-- re-scoring requests, and the bodies of description-only requests for the five suggesters.
WITH p AS (@parse_api_requests@), f AS (@request_features@)
SELECT request_seq, 'risk' AS task, regexp_replace(coalesce(description, ''), '[^A-Za-z0-9]', ' ', 'g') AS text, 2 AS ord
FROM p WHERE endpoint IN ('test', 'suggestWithCate')
UNION ALL
SELECT request_seq, 'risk', regexp_replace(coalesce(body, ''), '[^A-Za-z0-9]', ' ', 'g'), 2
FROM api_requests WHERE endpoint = 'suggest'
UNION ALL
SELECT request_seq, 'features', replace(array_to_string(list_transform(features, lambda t: t || ' '), ''), '/s', ' '), 1
FROM f
UNION ALL
SELECT r.request_seq, t.task, regexp_replace(coalesce(r.body, ''), '[^A-Za-z0-9]', ' ', 'g'), 2
FROM api_requests r, (VALUES ('assignment.group'), ('cordinator'), ('affected.item'), ('model'), ('category')) t(task)
WHERE r.endpoint = 'suggest'
