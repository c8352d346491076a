-- restate_batch_views: reference result in DuckDB SQL over the tables registered as views.
WITH candidates AS (
  SELECT DISTINCT tweet_id, CAST(ceil(created_date / 1800000) AS BIGINT) * 1800000 + k * 1800000 AS t FROM master_posts, range(0, 6) r(k)
), then_known AS (
  SELECT t, tag, count(*) AS n FROM (
    SELECT t, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag FROM (
      SELECT c.t, m.* FROM candidates c JOIN master_posts m ON m.tweet_id = c.tweet_id AND m.seq <= c.t * 1000
      QUALIFY row_number() OVER (PARTITION BY c.t, m.tweet_id ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST, user_name DESC NULLS LAST,
           user_loc DESC NULLS LAST, user_id DESC NULLS LAST, created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1)
    WHERE created_date > t - 10800000 AND created_date <= t AND hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE tag <> '' GROUP BY 1, 2
), now_known AS (
  SELECT t, tag, count(*) AS n FROM (
    SELECT t, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag FROM (
      SELECT c.t, m.* FROM candidates c JOIN master_posts m ON m.tweet_id = c.tweet_id
      QUALIFY row_number() OVER (PARTITION BY c.t, m.tweet_id ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST, user_name DESC NULLS LAST,
           user_loc DESC NULLS LAST, user_id DESC NULLS LAST, created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1)
    WHERE created_date > t - 10800000 AND created_date <= t AND hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE tag <> '' GROUP BY 1, 2
)
SELECT make_timestamp(t * 1000) AS window_end, tag AS hashtag, CAST(coalesce(a.n, 0) AS BIGINT) AS published, CAST(coalesce(b.n, 0) AS BIGINT) AS restated
FROM then_known a FULL JOIN now_known b USING (t, tag) WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
