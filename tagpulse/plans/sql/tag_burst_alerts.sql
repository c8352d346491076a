-- tag_burst_alerts: reference result in DuckDB SQL over the tables registered as views.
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
), c AS (
  SELECT CAST(ceil(created_date / 1800000) AS BIGINT) * 1800000 AS end_ms, tag, count(*) AS n FROM occ GROUP BY 1, 2
)
SELECT make_timestamp(a.end_ms * 1000) AS window_end, a.tag AS hashtag, CAST(a.n AS BIGINT) AS current,
  CAST(coalesce(b.n, 0) AS BIGINT) AS previous
FROM c a LEFT JOIN c b ON a.tag = b.tag AND b.end_ms = a.end_ms - 1800000
WHERE a.n >= 10 AND a.n >= 3 * coalesce(b.n, 0)
