-- Closed, non-knowledge-document changes, one row per change number (shared by the oracles below).
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY change_number ORDER BY change_number) AS rn
  FROM change_records
  WHERE status = 'closed' AND category <> 'KM Document'
) WHERE rn = 1
