-- Ranked neighbours (up to five) of impact and re-scoring requests.
WITH r AS (SELECT p.*, f.features FROM (@parse_api_requests@) p JOIN (@request_features@) f USING (request_seq)
           WHERE p.endpoint IN ('test', 'suggestWithCate')),
h AS (@build_change_history@),
rg AS (SELECT request_seq, id, features, regexp_replace(coalesce(description, ''), '[^A-Za-z0-9]', ' ', 'g') AS t FROM r),
hg AS (SELECT change_number, features, regexp_replace(coalesce(description, ''), '[^A-Za-z0-9]', ' ', 'g') AS t FROM h),
rs AS (SELECT *, list_distinct(list_transform(range(1, length(t) + 1), lambda k: substring(t, k, 1)) ||
                 list_transform(range(1, length(t)), lambda k: substring(t, k, 2))) AS g FROM rg),
hs AS (SELECT *, list_distinct(list_transform(range(1, length(t) + 1), lambda k: substring(t, k, 1)) ||
                 list_transform(range(1, length(t)), lambda k: substring(t, k, 2))) AS g FROM hg),
pairs AS (
  SELECT rs.request_seq, hs.change_number,
         len(list_intersect(rs.g, hs.g)) AS inter, len(rs.g) + len(hs.g) - len(list_intersect(rs.g, hs.g)) AS uni,
         (100 + coalesce(list_sum(list_transform(
             list_filter(list_distinct(rs.features), lambda tk: list_contains(hs.features, tk)),
             lambda tk: CASE WHEN contains(tk, 'AssignGroup') OR contains(tk, 'Coordinator') THEN 5
                             WHEN starts_with(tk, 'Gl') THEN 30 ELSE 20 END)), 0)) / 100.0 AS affinity
  FROM rs CROSS JOIN hs
  WHERE rs.id IS NULL OR rs.id <> hs.change_number),
scored AS (SELECT request_seq, change_number, 1 - inter / uni AS distance, affinity,
                  (1 - inter / uni) / affinity AS score FROM pairs WHERE uni > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_seq ORDER BY round(score, 9), change_number) AS INTEGER) AS rank FROM scored)
SELECT request_seq, rank, change_number, distance, affinity, score FROM ranked WHERE rank <= 5
