WITH pos AS (SELECT Glucose AS s FROM patients WHERE Outcome = 1),
neg AS (SELECT Glucose AS s FROM patients WHERE Outcome = 0),
pairs AS (SELECT sum(CASE WHEN pos.s > neg.s THEN 1.0 WHEN pos.s = neg.s THEN 0.5 ELSE 0.0 END) AS wins FROM pos, neg)
SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives,
  CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
       THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc
FROM pairs
