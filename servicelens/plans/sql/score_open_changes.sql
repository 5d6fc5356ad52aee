WITH m AS (@bayes_fit@),
w AS (@bayes_feature_weights@),
cls AS (SELECT DISTINCT result, n_class FROM m),
tot AS (SELECT sum(n_class) AS total FROM cls),
o AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
                 FROM change_records WHERE status = 'open') WHERE rn = 1),
req AS (
  SELECT change_number, list_filter([
         CASE WHEN category IS NOT NULL THEN 'Category ' || category END,
         CASE WHEN assign_dept IS NOT NULL THEN 'AssignGroup ' || assign_dept END,
         CASE WHEN coord_dept IS NOT NULL THEN 'Coordinator ' || coord_dept END,
         CASE WHEN risk_assessment IS NOT NULL THEN 'Risk ' || risk_assessment END,
         CASE WHEN gl_number IS NOT NULL THEN 'Gl ' || gl_number END,
         CASE WHEN logical_name IS NOT NULL THEN 'Logical ' || logical_name END], lambda x: x IS NOT NULL) AS features
  FROM o),
tok AS (SELECT change_number, unnest(features) AS feature FROM req),
sums AS (
  SELECT tok.change_number, cls.result, sum(ln(coalesce(w.weight, 0.5))) AS s
  FROM tok CROSS JOIN cls LEFT JOIN w ON w.feature = tok.feature AND w.result = cls.result
  GROUP BY tok.change_number, cls.result),
ls AS (
  SELECT r.change_number, cls.result, ln(cls.n_class / tot.total) + coalesce(s.s, 0) AS log_score
  FROM req r CROSS JOIN cls CROSS JOIN tot
  LEFT JOIN sums s ON s.change_number = r.change_number AND s.result = cls.result),
mx AS (SELECT *, max(log_score) OVER (PARTITION BY change_number) AS top FROM ls),
pr AS (
  SELECT change_number, result,
         exp(log_score - top) / sum(exp(log_score - top)) OVER (PARTITION BY change_number) AS probability,
         row_number() OVER (PARTITION BY change_number ORDER BY round(log_score, 9) DESC, result DESC) AS rank
  FROM mx)
SELECT change_number, CASE WHEN result THEN probability ELSE -probability END AS confidence
FROM pr WHERE rank = 1
ORDER BY confidence DESC, change_number
