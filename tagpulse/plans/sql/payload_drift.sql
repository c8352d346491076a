-- payload_drift: reference result in DuckDB SQL over the tables registered as views.
WITH raw AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, try(decode(value)) AS v FROM topic_log
), objects AS (
  SELECT day, CASE WHEN coalesce(json_valid(v), false) AND json_type(CASE WHEN coalesce(json_valid(v), false) THEN v END) = 'OBJECT' THEN v END AS j FROM raw
), members AS (
  SELECT day, j, unnest(json_keys(j)) AS member FROM objects WHERE j IS NOT NULL
), typed AS (
  SELECT day, member, CASE json_type(j, '$."' || member || '"')
    WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN CASE WHEN TRY_CAST(json_extract(j, '$."' || member || '"') AS BIGINT) IS NULL THEN 'number' ELSE 'integer' END
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM members
  UNION ALL SELECT day, NULL, 'unreadable' FROM objects WHERE j IS NULL
)
SELECT day, member, type, count(*) AS records,
  coalesce((member IN ('tweet_id', 'user_id', 'created_date') AND type IN ('integer', 'null'))
    OR (member IN ('user_name', 'user_loc', 'content', 'hashtag') AND type IN ('string', 'null')), false) AS expected
FROM typed GROUP BY ALL
