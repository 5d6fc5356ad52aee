WITH m AS (@bayes_fit@),
cls AS (SELECT DISTINCT result, n_class FROM m),
feat AS (SELECT feature, sum(n) AS t FROM m GROUP BY feature),
pairs AS (SELECT cls.result, feat.feature, feat.t, cls.n_class FROM cls CROSS JOIN feat)
SELECT p.result, p.feature,
       coalesce(m.n, 0) / p.n_class AS likelihood,
       (0.5 + p.t * (coalesce(m.n, 0) / p.n_class)) / (1 + p.t) AS weight
FROM pairs p LEFT JOIN m ON m.result = p.result AND m.feature = p.feature
