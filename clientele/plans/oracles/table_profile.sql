SELECT "column", type, rows, nulls, q[1] AS q0, q[2] AS q05, q[3] AS q50, q[4] AS q95, q[5] AS q99, q[6] AS q100 FROM (
SELECT 0 AS pos, 'patient_id' AS "column", 'bigint' AS type, count(*) AS rows, count(*) - count(patient_id) AS nulls, quantile_cont(patient_id, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 1 AS pos, 'Pregnancies' AS "column", 'int' AS type, count(*) AS rows, count(*) - count(Pregnancies) AS nulls, quantile_cont(Pregnancies, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 2 AS pos, 'Glucose' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(Glucose) AS nulls, quantile_cont(Glucose, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 3 AS pos, 'BloodPressure' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(BloodPressure) AS nulls, quantile_cont(BloodPressure, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 4 AS pos, 'SkinThickness' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(SkinThickness) AS nulls, quantile_cont(SkinThickness, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 5 AS pos, 'Insulin' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(Insulin) AS nulls, quantile_cont(Insulin, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 6 AS pos, 'BMI' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(BMI) AS nulls, quantile_cont(BMI, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 7 AS pos, 'DiabetesPedigreeFunction' AS "column", 'double' AS type, count(*) AS rows, count(*) - count(DiabetesPedigreeFunction) AS nulls, quantile_cont(DiabetesPedigreeFunction, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 8 AS pos, 'Age' AS "column", 'int' AS type, count(*) AS rows, count(*) - count(Age) AS nulls, quantile_cont(Age, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
UNION ALL
SELECT 9 AS pos, 'Outcome' AS "column", 'int' AS type, count(*) AS rows, count(*) - count(Outcome) AS nulls, quantile_cont(Outcome, [0.0, 0.05, 0.5, 0.95, 0.99, 1.0]) AS q FROM patients
) ORDER BY pos
