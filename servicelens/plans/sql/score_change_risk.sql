SELECT s.* FROM (@request_risk@) s JOIN api_requests r USING (request_seq) WHERE r.endpoint = 'test'
