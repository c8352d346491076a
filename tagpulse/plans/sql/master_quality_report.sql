-- master_quality_report: reference result in DuckDB SQL over the tables registered as views.
SELECT created_day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts,
  CAST(count(*) FILTER (WHERE hashtag IS NULL) AS BIGINT) AS null_tags,
  CAST(count(*) FILTER (WHERE hashtag = 'null') AS BIGINT) AS sentinel_tags,
  CAST(count(*) FILTER (WHERE hashtag = '') AS BIGINT) AS empty_tags,
  CAST(count(*) FILTER (WHERE seq - created_date * 1000 > 3600000000) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE user_loc IS NULL) AS BIGINT) AS null_locations
FROM master_posts GROUP BY 1
