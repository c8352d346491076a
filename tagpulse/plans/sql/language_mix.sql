-- language_mix: reference result in DuckDB SQL over the tables registered as views.
WITH matches AS (
  SELECT DISTINCT s.id, p.phrase_id
  FROM (SELECT DISTINCT id, list_distinct(list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')))) AS words FROM statuses) s
  JOIN (SELECT phrase_id, list_distinct(list_transform(list_filter(regexp_split_to_array(phrase, '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(w))) AS pw FROM tracked_phrases) p
    ON len(p.pw) > 0 AND list_has_all(s.words, p.pw)
), s AS (SELECT DISTINCT id, created_at, lang FROM statuses)
SELECT make_timestamp(CAST(floor(epoch_us(created_at) / 3600000000) AS BIGINT) * 3600000000) AS hour, lang, CAST(count(*) AS BIGINT) AS statuses,
  CAST(count(*) FILTER (WHERE id IN (SELECT id FROM matches)) AS BIGINT) AS tracked
FROM s GROUP BY 1, 2
