WITH s AS (SELECT min(Glucose) g0, max(Glucose) g1, min(BMI) b0, max(BMI) b1 FROM patients),
c AS (SELECT Outcome,
  CAST(CASE WHEN g1 = g0 THEN 1 ELSE least(floor((Glucose - g0) / ((g1 - g0) / 10)) + 1, 10) END AS INTEGER) AS glucose_bin,
  CAST(CASE WHEN b1 = b0 THEN 1 ELSE least(floor((BMI - b0) / ((b1 - b0) / 10)) + 1, 10) END AS INTEGER) AS bmi_bin
  FROM patients, s)
SELECT Outcome, glucose_bin, bmi_bin, count(*) AS count FROM c GROUP BY ALL
