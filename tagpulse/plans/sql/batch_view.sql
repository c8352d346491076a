-- batch_view: reference result in DuckDB SQL over the tables registered as views.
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
)
SELECT tag AS hashtag, CAST(count(*) AS BIGINT) AS count FROM occ
WHERE created_date > 1772312400000 AND created_date <= 1772323200000 GROUP BY 1
