WITH pa AS (SELECT task_response_id, match_id, evaluator_id, player_id, attribute_id, count(*) AS n,
  count(*) FILTER (WHERE attribute_value IS NULL) AS nulls, max(position_id) AS pos FROM scout_scores GROUP BY ALL),
s AS (SELECT task_response_id, match_id, evaluator_id, player_id, max(pos) AS position_id, sum(n) AS attributes,
  count(*) AS distinct_attributes, sum(nulls) AS null_values, count(*) FILTER (WHERE n > 1) AS repeated
  FROM pa GROUP BY task_response_id, match_id, evaluator_id, player_id)
SELECT s.task_response_id, s.match_id, s.evaluator_id, s.player_id, s.position_id, l.potential_label,
  CAST(s.attributes AS BIGINT) AS attributes, s.distinct_attributes, CAST(s.null_values AS BIGINT) AS null_values, s.repeated
FROM s JOIN scout_labels l USING (task_response_id, match_id, evaluator_id, player_id)
