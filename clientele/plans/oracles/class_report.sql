WITH m AS (SELECT task_response_id, match_id, evaluator_id, player_id, avg(attribute_value) AS m FROM scout_scores
  GROUP BY task_response_id, match_id, evaluator_id, player_id),
j AS (SELECT l.potential_label AS t,
  CASE WHEN m > 67 THEN 'highlighted' WHEN m < 45 THEN 'below_average' ELSE 'average' END AS p
  FROM scout_labels l JOIN m USING (task_response_id, match_id, evaluator_id, player_id) WHERE m IS NOT NULL),
cls AS (SELECT t AS c FROM j UNION SELECT p FROM j),
per AS (SELECT c AS class,
  (SELECT count(*) FROM j WHERE t = c AND p = c) AS tp,
  (SELECT count(*) FROM j WHERE p = c) AS pn,
  (SELECT count(*) FROM j WHERE t = c) AS support FROM cls),
r AS (SELECT class, CASE WHEN pn = 0 THEN 0.0 ELSE tp / pn END AS precision,
  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
  CASE WHEN support + pn = 0 THEN 0.0 ELSE 2 * tp / (support + pn) END AS f1, support, tp FROM per),
tot AS (SELECT sum(support) AS n, sum(tp) AS hits FROM r)
SELECT class, precision, recall, f1, support FROM r
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(tot.n) FROM r, tot
UNION ALL SELECT 'weighted avg', sum(precision * support) / max(tot.n), sum(recall * support) / max(tot.n), sum(f1 * support) / max(tot.n), max(tot.n) FROM r, tot
UNION ALL SELECT 'accuracy', hits / n, hits / n, hits / n, n FROM tot
