WITH n AS (SELECT request_seq, list({'rank': rank, 'change_number': change_number, 'distance': distance, 'score': score}
                                    ORDER BY rank) AS related
           FROM (@request_neighbours@) WHERE rank <= 3 GROUP BY request_seq)
SELECT s.request_seq, s.risk, coalesce(n.related, []) AS related
FROM (@request_risk@) s JOIN api_requests r USING (request_seq) LEFT JOIN n USING (request_seq)
WHERE r.endpoint = 'suggestWithCate'
