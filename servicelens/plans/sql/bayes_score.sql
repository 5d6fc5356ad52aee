WITH m AS (@bayes_fit@),
w AS (@bayes_feature_weights@),
cls AS (SELECT DISTINCT result, n_class FROM m),
tot AS (SELECT sum(n_class) AS total FROM cls),
req AS (@request_features@),
tok AS (SELECT request_seq, unnest(features) AS feature FROM req),
pairs AS (SELECT req.request_seq, cls.result, cls.n_class FROM req CROSS JOIN cls),
sums AS (
  SELECT tok.request_seq, cls.result, sum(ln(coalesce(w.weight, 0.5))) AS s
  FROM tok CROSS JOIN cls LEFT JOIN w ON w.feature = tok.feature AND w.result = cls.result
  GROUP BY tok.request_seq, cls.result),
ls AS (
  SELECT p.request_seq, p.result, ln(p.n_class / tot.total) + coalesce(s.s, 0) AS log_score
  FROM pairs p CROSS JOIN tot LEFT JOIN sums s ON s.request_seq = p.request_seq AND s.result = p.result),
mx AS (SELECT *, max(log_score) OVER (PARTITION BY request_seq) AS top FROM ls),
pr AS (
  SELECT request_seq, result, log_score,
         exp(log_score - top) / sum(exp(log_score - top)) OVER (PARTITION BY request_seq) AS probability,
         CAST(row_number() OVER (PARTITION BY request_seq ORDER BY round(log_score, 9) DESC, result DESC) AS INTEGER) AS rank
  FROM mx)
SELECT request_seq, result, log_score, probability, rank,
       max(CASE WHEN rank = 1 THEN CASE WHEN result THEN probability ELSE -probability END END)
         OVER (PARTITION BY request_seq) AS confidence
FROM pr
