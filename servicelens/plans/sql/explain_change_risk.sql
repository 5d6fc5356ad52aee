WITH w AS (@bayes_feature_weights@),
c AS (SELECT feature, ln(max(weight) FILTER (result) / max(weight) FILTER (NOT result)) AS contribution FROM w GROUP BY feature),
r AS (SELECT f.request_seq, unnest(f.features) AS feature
      FROM (@request_features@) f JOIN api_requests a ON a.request_seq = f.request_seq AND a.endpoint = 'test')
SELECT r.request_seq, r.feature, coalesce(c.contribution, 0) AS contribution,
       row_number() OVER (PARTITION BY r.request_seq ORDER BY round(coalesce(c.contribution, 0), 9) DESC, r.feature) AS rank
FROM r LEFT JOIN c ON c.feature = r.feature
WHERE (SELECT count(DISTINCT result) FROM w) = 2
