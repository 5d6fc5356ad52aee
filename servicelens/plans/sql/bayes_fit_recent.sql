WITH e AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
                 FROM change_records WHERE status = 'closed' AND category <> 'KM Document') WHERE rn = 1),
h AS (@build_change_history@),
k AS (
  SELECT h.* FROM h JOIN e USING (change_number)
  ORDER BY e.latest_impl_end DESC NULLS LAST, h.change_number DESC LIMIT 1000),
cls AS (SELECT result, count(*) AS n_class FROM k GROUP BY result),
tok AS (SELECT result, unnest(features) AS feature FROM k)
SELECT tok.result, feature, count(*) AS n, any_value(cls.n_class) AS n_class
FROM tok JOIN cls USING (result) GROUP BY tok.result, feature
