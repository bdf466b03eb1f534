SELECT "column", count, mean, CASE WHEN count >= 2 THEN std END AS std, min, q[1] AS q05, q[2] AS q10, q[3] AS q20, q[4] AS q30, q[5] AS q40, q[6] AS q50, q[7] AS q60, q[8] AS q70, q[9] AS q80, q[10] AS q90, q[11] AS q95, q[12] AS q99, max FROM (
SELECT 'Pregnancies' AS "column", count(Pregnancies) AS count, avg(Pregnancies) AS mean, stddev_samp(Pregnancies) AS std, min(Pregnancies)::DOUBLE AS min, quantile_cont(Pregnancies, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(Pregnancies)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'Glucose' AS "column", count(Glucose) AS count, avg(Glucose) AS mean, stddev_samp(Glucose) AS std, min(Glucose)::DOUBLE AS min, quantile_cont(Glucose, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(Glucose)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'BloodPressure' AS "column", count(BloodPressure) AS count, avg(BloodPressure) AS mean, stddev_samp(BloodPressure) AS std, min(BloodPressure)::DOUBLE AS min, quantile_cont(BloodPressure, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(BloodPressure)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'SkinThickness' AS "column", count(SkinThickness) AS count, avg(SkinThickness) AS mean, stddev_samp(SkinThickness) AS std, min(SkinThickness)::DOUBLE AS min, quantile_cont(SkinThickness, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(SkinThickness)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'Insulin' AS "column", count(Insulin) AS count, avg(Insulin) AS mean, stddev_samp(Insulin) AS std, min(Insulin)::DOUBLE AS min, quantile_cont(Insulin, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(Insulin)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'BMI' AS "column", count(BMI) AS count, avg(BMI) AS mean, stddev_samp(BMI) AS std, min(BMI)::DOUBLE AS min, quantile_cont(BMI, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(BMI)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'DiabetesPedigreeFunction' AS "column", count(DiabetesPedigreeFunction) AS count, avg(DiabetesPedigreeFunction) AS mean, stddev_samp(DiabetesPedigreeFunction) AS std, min(DiabetesPedigreeFunction)::DOUBLE AS min, quantile_cont(DiabetesPedigreeFunction, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(DiabetesPedigreeFunction)::DOUBLE AS max FROM patients
UNION ALL
SELECT 'Age' AS "column", count(Age) AS count, avg(Age) AS mean, stddev_samp(Age) AS std, min(Age)::DOUBLE AS min, quantile_cont(Age, [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99]) AS q, max(Age)::DOUBLE AS max FROM patients
)
