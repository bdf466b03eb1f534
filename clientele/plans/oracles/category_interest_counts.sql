WITH s AS (SELECT DISTINCT * FROM shoppers),
items AS (
  SELECT master_id,
         list_filter(list_transform(string_split(regexp_replace(trim(interested_in_categories_12), '^\[|\]$', '', 'g'), ','), lambda x: trim(x)), lambda x: x <> '') AS cats
  FROM s),
total AS (SELECT count(DISTINCT master_id) AS n FROM s),
e AS (SELECT DISTINCT master_id, unnest(cats) AS category FROM items)
SELECT category, count(DISTINCT master_id) AS shoppers, count(DISTINCT master_id) / max(total.n) AS share
FROM e, total GROUP BY category
