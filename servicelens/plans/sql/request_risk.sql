-- Blended risk of every impact and re-scoring request.
WITH b AS (SELECT request_seq, confidence AS bayes FROM (@bayes_score@) WHERE rank = 1),
t AS (SELECT request_seq, CASE WHEN probability >= 0.5 THEN probability ELSE probability - 1 END AS text
      FROM (@lm_scores@) WHERE task = 'risk' AND class = 'true'),
j AS (SELECT b.request_seq, bayes, text,
             1.0839264057606783 * bayes + 0.2770613798522845 * text - 0.19389341440327365 AS margin
      FROM b JOIN t USING (request_seq))
SELECT request_seq, bayes, text, margin, margin > 0 AS prediction, least(1.0, greatest(0.0, (margin + 1) / 2)) AS risk FROM j
