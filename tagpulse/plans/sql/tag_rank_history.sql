-- tag_rank_history: reference result in DuckDB SQL over the tables registered as views.
WITH latest AS (
  SELECT * FROM master_posts
  QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST,
             user_name DESC NULLS LAST, user_loc DESC NULLS LAST, user_id DESC NULLS LAST,
             created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
), occ AS (
  SELECT * FROM (
    SELECT tweet_id, user_id, user_loc, created_date, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag
    FROM latest WHERE hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE tag <> ''
), w AS (
  SELECT CAST(ceil(created_date / 1800000) AS BIGINT) * 1800000 + k * 1800000 AS end_ms, tag
  FROM occ, range(0, 6) t(k)
), c AS (SELECT end_ms, tag, count(*) AS n FROM w GROUP BY 1, 2)
SELECT make_timestamp(end_ms * 1000) AS window_end, CAST(r AS INTEGER) AS rank, tag AS hashtag, CAST(n AS BIGINT) AS count
FROM (SELECT *, row_number() OVER (PARTITION BY end_ms ORDER BY n DESC, tag) AS r FROM c) WHERE r <= 20
