-- late_messages: reference result in DuckDB SQL over the tables registered as views.
WITH raw AS (
  SELECT "partition", "offset", "timestamp", epoch_us("timestamp") AS seq, try(decode(value)) AS v FROM topic_log
), valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(v), false) THEN v END AS jv FROM raw
), checked AS (
  SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j, json_type(jv) = 'OBJECT' AS ok FROM valid
), decoded AS (
  SELECT "partition", "offset", "timestamp", seq,
    CASE WHEN coalesce(ok, false) AND json_type(j, '$.tweet_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.tweet_id') AS BIGINT) END AS tweet_id,
    CASE WHEN coalesce(ok, false) AND json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN json_type(j, '$.user_name') = 'VARCHAR' THEN json_extract_string(j, '$.user_name')
         WHEN json_type(j, '$.user_name') IS NULL OR json_type(j, '$.user_name') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.user_name') AS VARCHAR) END AS user_name,
    CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN json_type(j, '$.user_loc') = 'VARCHAR' THEN json_extract_string(j, '$.user_loc')
         WHEN json_type(j, '$.user_loc') IS NULL OR json_type(j, '$.user_loc') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.user_loc') AS VARCHAR) END AS user_loc,
    CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content')
         WHEN json_type(j, '$.content') IS NULL OR json_type(j, '$.content') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.content') AS VARCHAR) END AS content,
    CASE WHEN NOT coalesce(ok, false) THEN NULL WHEN json_type(j, '$.hashtag') = 'VARCHAR' THEN json_extract_string(j, '$.hashtag')
         WHEN json_type(j, '$.hashtag') IS NULL OR json_type(j, '$.hashtag') = 'NULL' THEN NULL
         ELSE CAST(json_extract(j, '$.hashtag') AS VARCHAR) END AS hashtag,
    CASE WHEN coalesce(ok, false) AND json_type(j, '$.created_date') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_date') AS BIGINT) END AS created_date
  FROM checked
)
SELECT "partition", "offset", tweet_id, created_date, epoch_ms("timestamp") - created_date AS lag_ms
FROM decoded WHERE created_date IS NOT NULL AND epoch_ms("timestamp") - created_date > 10800000
