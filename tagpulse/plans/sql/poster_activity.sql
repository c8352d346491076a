-- poster_activity: reference result in DuckDB SQL over the tables registered as views.
WITH latest AS (
  SELECT * FROM master_posts
  QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST,
             user_name DESC NULLS LAST, user_loc DESC NULLS LAST, user_id DESC NULLS LAST,
             created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
), w AS (
  SELECT * FROM latest WHERE created_date > 1772312400000 AND created_date <= 1772323200000
), occ AS (
  SELECT * FROM (
    SELECT tweet_id, user_id, user_loc, created_date, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag
    FROM w WHERE hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE tag <> ''
), p AS (SELECT user_id, count(*) AS posts FROM w GROUP BY 1),
t AS (SELECT user_id, count(*) AS n FROM occ GROUP BY 1)
SELECT p.user_id, CAST(p.posts AS BIGINT) AS posts, CAST(coalesce(t.n, 0) AS BIGINT) AS tag_occurrences,
  p.posts / (SELECT count(*) FROM w) AS share
FROM p LEFT JOIN t USING (user_id)
