SELECT CAST(x.j AS INTEGER) AS j, sum(p.label * x.v) AS v
FROM (@points_matrix@) x JOIN (@parse_labeled_points@) p ON p.line_no = x.i GROUP BY x.j
