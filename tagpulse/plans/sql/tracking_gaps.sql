-- tracking_gaps: reference result in DuckDB SQL over the tables registered as views.
WITH matches AS (
  SELECT DISTINCT s.id, p.phrase_id
  FROM (SELECT DISTINCT id, list_distinct(list_transform(list_filter(regexp_split_to_array(coalesce(text, ''), '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(regexp_replace(replace(w, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')))) AS words FROM statuses) s
  JOIN (SELECT phrase_id, list_distinct(list_transform(list_filter(regexp_split_to_array(phrase, '[^\p{L}\p{N}_]+'), lambda w: w <> ''), lambda w: lower(w))) AS pw FROM tracked_phrases) p
    ON len(p.pw) > 0 AND list_has_all(s.words, p.pw)
), english AS (
  SELECT id, any_value(coalesce(array_to_string(list_transform(hashtag_entities, lambda e: coalesce(e.text, 'null')), ', '), '')) AS hashtag
  FROM statuses WHERE lang = 'en' GROUP BY id
), tags AS (
  SELECT DISTINCT id, tag FROM (
    SELECT id, unnest(string_split(lower(regexp_replace(replace(hashtag, 'İ', 'i' || chr(775)), '(\p{L})Σ($|[^\p{L}])', '\1ς\2', 'g')), ', ')) AS tag FROM english WHERE hashtag <> 'null') WHERE tag <> ''
), counts AS (
  SELECT tag AS hashtag, count(*) FILTER (id IN (SELECT id FROM matches)) AS collected, count(*) FILTER (id NOT IN (SELECT id FROM matches)) AS missed
  FROM tags GROUP BY 1
)
SELECT hashtag, collected, missed, collected / (collected + missed) AS on_topic FROM counts WHERE missed > 0
