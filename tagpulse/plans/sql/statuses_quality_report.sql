-- statuses_quality_report: reference result in DuckDB SQL over the tables registered as views.
WITH s AS (SELECT *, make_timestamp(CAST(floor(epoch_us(created_at) / 3600000000) AS BIGINT) * 3600000000) AS hour FROM statuses)
SELECT hour, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS statuses,
  CAST(count(*) - count(DISTINCT id) AS BIGINT) AS repeats,
  CAST(count(*) FILTER (WHERE lang IS NULL) AS BIGINT) AS null_lang,
  CAST(count(*) FILTER (WHERE "user" IS NULL) AS BIGINT) AS null_user,
  CAST(count(*) FILTER (WHERE hashtag_entities IS NULL) AS BIGINT) AS null_entities,
  CAST(count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS BIGINT) AS retweets
FROM s GROUP BY 1
