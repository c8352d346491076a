-- compact_master: reference result in DuckDB SQL over the tables registered as views.
WITH latest AS (
  SELECT * FROM master_posts
  QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY seq DESC NULLS LAST, hashtag DESC NULLS LAST, content DESC NULLS LAST,
             user_name DESC NULLS LAST, user_loc DESC NULLS LAST, user_id DESC NULLS LAST,
             created_date DESC NULLS LAST, created_day DESC NULLS LAST) = 1
)
SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date, seq, created_day FROM latest
