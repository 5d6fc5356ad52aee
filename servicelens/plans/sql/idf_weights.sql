WITH d AS (SELECT row_number() OVER () AS doc, text FROM (@prepare_incident_text@)),
n AS (SELECT count(*) AS n FROM d),
w AS (SELECT DISTINCT doc, lower(x) AS word
      FROM (SELECT doc, unnest(string_split_regex(coalesce(text, ''), '[^A-Za-z0-9_]')) AS x FROM d)
      WHERE length(x) > 0),
f AS (SELECT word, count(*) AS df FROM w GROUP BY word)
SELECT word, df, CASE WHEN df >= 5 THEN ln((n.n + 1.0) / (df + 1.0)) ELSE 0.0 END AS idf FROM f, n
