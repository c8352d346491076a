-- rolling_batch_views: reference result in DuckDB SQL over the tables registered as views.
WITH ticks AS (SELECT 1772323200000 - k * 1800000 AS t FROM range(0, 6) r(k)),
latest AS (
  SELECT t, m.* FROM ticks, master_posts m WHERE coalesce(m.seq, 0) <= t * 1000
  QUALIFY row_number() OVER (PARTITION BY t, tweet_id ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST, user_name DESC NULLS LAST,
           user_loc DESC NULLS LAST, user_id DESC NULLS LAST, created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
), kept AS (SELECT t, hashtag FROM latest WHERE created_date > t - 10800000 AND created_date <= t AND hashtag IS NOT NULL AND hashtag <> 'null'),
occ AS (SELECT t, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag FROM kept)
SELECT make_timestamp(t * 1000) AS window_end, tag AS hashtag, count(*) AS count FROM occ WHERE tag <> '' GROUP BY 1, 2
