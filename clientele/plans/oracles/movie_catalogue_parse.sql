WITH t AS (SELECT movieId, trim(title) AS t, genres FROM movies)
SELECT movieId,
  CASE WHEN regexp_matches(t, '^(.*) \(([0-9]{4})\)$', 's') THEN trim(regexp_extract(t, '^(.*) \(([0-9]{4})\)$', 1, 's')) ELSE t END AS clean_title,
  CASE WHEN regexp_matches(t, '^(.*) \(([0-9]{4})\)$', 's') THEN CAST(regexp_extract(t, '^(.*) \(([0-9]{4})\)$', 2, 's') AS INTEGER) END AS year,
  CASE WHEN genres = '(no genres listed)' THEN CAST([] AS VARCHAR[]) ELSE string_split(genres, '|') END AS genres
FROM t
