-- using build_change_history=train_changes, lm_request_texts=test_change_texts, request_features=test_change_features
WITH b AS (SELECT request_seq AS change_number, confidence AS bayes FROM (@bayes_score@) WHERE rank = 1),
t AS (SELECT request_seq AS change_number,
             CASE WHEN probability >= 0.5 THEN probability ELSE probability - 1 END AS text
      FROM (@lm_scores@) WHERE task = 'risk' AND class = 'true'),
te AS (@test_changes@),
p AS (SELECT te.result, b.bayes, t.text,
             1.0839264057606783 * b.bayes + 0.2770613798522845 * t.text - 0.19389341440327365 AS margin
      FROM te JOIN b USING (change_number) JOIN t USING (change_number)),
m AS (SELECT 'bayes' AS model, result, bayes > 0 AS pred FROM p
      UNION ALL SELECT 'text', result, text > 0 FROM p
      UNION ALL SELECT 'combined', result, margin > 0 FROM p),
c AS (SELECT model,
        count(*) FILTER (WHERE result AND pred) AS tp, count(*) FILTER (WHERE NOT result AND pred) AS fp,
        count(*) FILTER (WHERE result AND NOT pred) AS fn, count(*) FILTER (WHERE NOT result AND NOT pred) AS tn
      FROM m GROUP BY model),
r AS (SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
             tp / nullif(tp + fn, 0) AS recall FROM c)
SELECT model, tp, fp, fn, tn, accuracy, precision, recall,
       2 * precision * recall / nullif(precision + recall, 0) AS f1,
       2 * accuracy * recall / nullif(accuracy + recall, 0) AS f_accuracy_recall
FROM r
