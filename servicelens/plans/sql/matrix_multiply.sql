SELECT CAST(a.j AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j, sum(a.v * b.v) AS v
FROM (@points_matrix@) a JOIN (@points_matrix@) b ON a.i = b.i GROUP BY a.j, b.j
