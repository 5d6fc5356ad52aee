WITH r AS (
  SELECT * FROM api_requests WHERE endpoint IN ('test', 'suggestWithCate', 'suggest')
), ok AS (
  SELECT * FROM r
  WHERE endpoint = 'suggest'
     OR (json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT')
)
SELECT request_seq, endpoint, received_at,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.id') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.id' WHEN json_type(TRY_CAST(body AS JSON), '$.id') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.id' AS VARCHAR) END END AS id,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.category') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.category' WHEN json_type(TRY_CAST(body AS JSON), '$.category') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.category' AS VARCHAR) END END AS category,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.assignGroup') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.assignGroup' WHEN json_type(TRY_CAST(body AS JSON), '$.assignGroup') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.assignGroup' AS VARCHAR) END END AS assign_group,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.coordinator') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.coordinator' WHEN json_type(TRY_CAST(body AS JSON), '$.coordinator') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.coordinator' AS VARCHAR) END END AS coordinator,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.risk') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.risk' WHEN json_type(TRY_CAST(body AS JSON), '$.risk') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.risk' AS VARCHAR) END END AS risk,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.priority') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.priority' WHEN json_type(TRY_CAST(body AS JSON), '$.priority') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.priority' AS VARCHAR) END END AS priority,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.gl') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.gl' WHEN json_type(TRY_CAST(body AS JSON), '$.gl') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.gl' AS VARCHAR) END END AS gl,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.logicalName') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.logicalName' WHEN json_type(TRY_CAST(body AS JSON), '$.logicalName') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.logicalName' AS VARCHAR) END END AS logical_name,
  CASE WHEN endpoint = 'suggest' THEN NULL ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.service') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.service' WHEN json_type(TRY_CAST(body AS JSON), '$.service') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.service' AS VARCHAR) END END AS service,
  CASE WHEN endpoint = 'suggest' THEN body ELSE CASE WHEN json_type(TRY_CAST(body AS JSON), '$.description') = 'VARCHAR' THEN TRY_CAST(body AS JSON)->>'$.description' WHEN json_type(TRY_CAST(body AS JSON), '$.description') = 'NULL' THEN NULL ELSE CAST(TRY_CAST(body AS JSON)->'$.description' AS VARCHAR) END END AS description
FROM ok
