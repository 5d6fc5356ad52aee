-- Log joint and posterior of every (request, task, class) by interpolated back-off.
WITH m AS (@char_lm_fit@),
cls AS (SELECT DISTINCT task, class, examples FROM m),
tot AS (SELECT task, sum(examples) AS all_ex, count(*) AS n_cls FROM cls GROUP BY task),
ctx AS (SELECT task, class, context, sum(n) AS nh, count(*) AS dh FROM m GROUP BY ALL),
top_stats AS (SELECT task, class, nh AS n0, dh AS d0 FROM ctx WHERE context = ''),
t AS (@lm_request_texts@),
tp AS (SELECT request_seq, task, ord, chr(65535) || text || chr(65535) AS p FROM t),
pos AS (SELECT request_seq, task, ord, p, unnest(range(2, length(p) + 1)) AS k FROM tp),
keys AS (SELECT request_seq, task, ord, CASE WHEN ord = 2 THEN substring(p, k - 1, 1) ELSE '' END AS h,
                substring(p, k, 1) AS x, count(*) AS mult FROM pos GROUP BY ALL),
pairs AS (SELECT keys.*, cls.class FROM keys JOIN cls USING (task)),
p0 AS (SELECT pairs.*, (coalesce(mt.n, 0) + ord * ts.d0 / 65535.0) / (ts.n0 + ord * ts.d0) AS p0
       FROM pairs JOIN top_stats ts USING (task, class)
       LEFT JOIN m mt ON mt.task = pairs.task AND mt.class = pairs.class AND mt.context = '' AND mt.symbol = pairs.x),
p1 AS (SELECT p0.*, c.nh, c.dh, coalesce(mm.n, 0) AS cnt
       FROM p0 LEFT JOIN ctx c ON p0.ord = 2 AND c.task = p0.task AND c.class = p0.class AND c.context = p0.h
       LEFT JOIN m mm ON p0.ord = 2 AND mm.task = p0.task AND mm.class = p0.class AND mm.context = p0.h AND mm.symbol = p0.x),
lp AS (SELECT request_seq, task, class,
              sum(mult * ln(CASE WHEN ord = 1 OR nh IS NULL THEN p0 ELSE (cnt + ord * dh * p0) / (nh + ord * dh) END)) AS s
       FROM p1 GROUP BY ALL),
lj AS (SELECT lp.request_seq, lp.task, lp.class, ln((cls.examples + 1.0) / (tot.all_ex + tot.n_cls)) + lp.s AS log_joint
       FROM lp JOIN cls USING (task, class) JOIN tot USING (task)),
mx AS (SELECT *, max(log_joint) OVER (PARTITION BY request_seq, task) AS top FROM lj)
SELECT request_seq, task, class, log_joint,
       exp(log_joint - top) / sum(exp(log_joint - top)) OVER (PARTITION BY request_seq, task) AS probability,
       row_number() OVER (PARTITION BY request_seq, task ORDER BY round(log_joint, 9) DESC, class) AS rank
FROM mx
