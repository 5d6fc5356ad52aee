-- Entries (i = line_no, j = feature index from 0, v) of the valid points' feature matrix.
SELECT line_no AS i, CAST(j - 1 AS BIGINT) AS j, features[j] AS v
FROM (@parse_labeled_points@), range(1, 9) AS r(j)
