SELECT s.request_seq, s.class, s.log_joint, s.probability
FROM (@lm_scores@) s JOIN api_requests r USING (request_seq)
WHERE s.task = 'risk' AND r.endpoint = 'test'
