WITH c AS (SELECT count(*) FILTER (WHERE Outcome = 1 AND Glucose > 140) AS tp,
                  count(*) FILTER (WHERE Outcome = 0 AND Glucose > 140) AS fp,
                  count(*) FILTER (WHERE Outcome = 0 AND NOT Glucose > 140) AS tn,
                  count(*) FILTER (WHERE Outcome = 1 AND NOT Glucose > 140) AS fn FROM patients)
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
