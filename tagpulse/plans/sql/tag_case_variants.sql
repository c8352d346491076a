-- tag_case_variants: reference result in DuckDB SQL over the tables registered as views.
WITH latest AS (
  SELECT * FROM master_posts
  QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST,
             user_name DESC NULLS LAST, user_loc DESC NULLS LAST, user_id DESC NULLS LAST,
             created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
), tok AS (
  SELECT * FROM (SELECT unnest(string_split(hashtag, ', ')) AS token FROM latest WHERE hashtag IS NOT NULL AND hashtag <> 'null')
  WHERE token <> ''
), c AS (SELECT lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')) AS tag, token, count(*) AS n FROM tok GROUP BY 1, 2)
SELECT tag AS hashtag, CAST(count(*) AS BIGINT) AS spellings, arg_min(token, (-n, token)) AS top_spelling,
  CAST(sum(n) AS BIGINT) AS occurrences
FROM c GROUP BY 1
