SELECT Outcome, 'Pregnancies' AS "column", avg(Pregnancies) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'Glucose' AS "column", avg(Glucose) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'BloodPressure' AS "column", avg(BloodPressure) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'SkinThickness' AS "column", avg(SkinThickness) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'Insulin' AS "column", avg(Insulin) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'BMI' AS "column", avg(BMI) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'DiabetesPedigreeFunction' AS "column", avg(DiabetesPedigreeFunction) AS mean FROM patients GROUP BY Outcome
UNION ALL
SELECT Outcome, 'Age' AS "column", avg(Age) AS mean FROM patients GROUP BY Outcome
