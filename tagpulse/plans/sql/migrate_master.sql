-- migrate_master: reference result in DuckDB SQL over the tables registered as views.
SELECT tweet_id, user_id, user_name, user_loc, content, hashtag, created_date, seq, created_day FROM master_posts
