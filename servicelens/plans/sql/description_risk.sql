SELECT s.request_seq, s.probability, CASE WHEN s.probability >= 0.5 THEN s.probability ELSE s.probability - 1 END AS confidence
FROM (@lm_scores@) s JOIN api_requests r USING (request_seq)
WHERE s.task = 'risk' AND s.class = 'true' AND r.endpoint = 'test'
