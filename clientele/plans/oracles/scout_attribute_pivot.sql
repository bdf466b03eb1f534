SELECT player_id, position_id, potential_label,
  avg(attribute_value) FILTER (WHERE attribute_id = 4322) AS "4322",
  avg(attribute_value) FILTER (WHERE attribute_id = 4323) AS "4323",
  avg(attribute_value) FILTER (WHERE attribute_id = 4324) AS "4324",
  avg(attribute_value) FILTER (WHERE attribute_id = 4325) AS "4325",
  avg(attribute_value) FILTER (WHERE attribute_id = 4327) AS "4327",
  avg(attribute_value) FILTER (WHERE attribute_id = 4328) AS "4328",
  avg(attribute_value) FILTER (WHERE attribute_id = 4329) AS "4329",
  avg(attribute_value) FILTER (WHERE attribute_id = 4330) AS "4330",
  avg(attribute_value) FILTER (WHERE attribute_id = 4331) AS "4331",
  avg(attribute_value) FILTER (WHERE attribute_id = 4332) AS "4332",
  avg(attribute_value) FILTER (WHERE attribute_id = 4334) AS "4334",
  avg(attribute_value) FILTER (WHERE attribute_id = 4335) AS "4335",
  avg(attribute_value) FILTER (WHERE attribute_id = 4336) AS "4336",
  avg(attribute_value) FILTER (WHERE attribute_id = 4337) AS "4337",
  avg(attribute_value) FILTER (WHERE attribute_id = 4338) AS "4338",
  avg(attribute_value) FILTER (WHERE attribute_id = 4339) AS "4339",
  avg(attribute_value) FILTER (WHERE attribute_id = 4340) AS "4340",
  avg(attribute_value) FILTER (WHERE attribute_id = 4341) AS "4341",
  avg(attribute_value) FILTER (WHERE attribute_id = 4342) AS "4342",
  avg(attribute_value) FILTER (WHERE attribute_id = 4343) AS "4343",
  avg(attribute_value) FILTER (WHERE attribute_id = 4344) AS "4344",
  avg(attribute_value) FILTER (WHERE attribute_id = 4346) AS "4346",
  avg(attribute_value) FILTER (WHERE attribute_id = 4347) AS "4347",
  avg(attribute_value) FILTER (WHERE attribute_id = 4348) AS "4348",
  avg(attribute_value) FILTER (WHERE attribute_id = 4349) AS "4349",
  avg(attribute_value) FILTER (WHERE attribute_id = 4350) AS "4350",
  avg(attribute_value) FILTER (WHERE attribute_id = 4351) AS "4351",
  avg(attribute_value) FILTER (WHERE attribute_id = 4353) AS "4353",
  avg(attribute_value) FILTER (WHERE attribute_id = 4354) AS "4354",
  avg(attribute_value) FILTER (WHERE attribute_id = 4355) AS "4355",
  avg(attribute_value) FILTER (WHERE attribute_id = 4356) AS "4356",
  avg(attribute_value) FILTER (WHERE attribute_id = 4357) AS "4357",
  avg(attribute_value) FILTER (WHERE attribute_id = 4359) AS "4359",
  avg(attribute_value) FILTER (WHERE attribute_id = 4360) AS "4360"
FROM scout_scores s JOIN scout_labels l USING (task_response_id, match_id, evaluator_id, player_id)
WHERE position_id <> 1 AND potential_label <> 'below_average'
GROUP BY player_id, position_id, potential_label
