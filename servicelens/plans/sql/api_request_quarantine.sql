SELECT r.request_seq, r.endpoint, r.received_at, r.body, 'body is not a single JSON object' AS reason
FROM api_requests r
WHERE r.endpoint IN ('test', 'suggestWithCate')
  AND r.request_seq NOT IN (SELECT request_seq FROM (@parse_api_requests@))
