WITH q AS (SELECT quantile_cont(CAST(Pregnancies AS DOUBLE), [0.05, 0.95]) AS Pregnancies, quantile_cont(CAST(Glucose AS DOUBLE), [0.05, 0.95]) AS Glucose, quantile_cont(CAST(BloodPressure AS DOUBLE), [0.05, 0.95]) AS BloodPressure, quantile_cont(CAST(SkinThickness AS DOUBLE), [0.05, 0.95]) AS SkinThickness, quantile_cont(CAST(Insulin AS DOUBLE), [0.05, 0.95]) AS Insulin, quantile_cont(CAST(BMI AS DOUBLE), [0.05, 0.95]) AS BMI, quantile_cont(CAST(DiabetesPedigreeFunction AS DOUBLE), [0.05, 0.95]) AS DiabetesPedigreeFunction, quantile_cont(CAST(Age AS DOUBLE), [0.05, 0.95]) AS Age FROM patients)
SELECT "column", low, up, outliers, outliers > 0 AS has_outliers FROM (
SELECT 'Pregnancies' AS "column", (q.Pregnancies[1] - 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) AS low, (q.Pregnancies[2] + 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) AS up, (SELECT count(*) FROM patients WHERE Pregnancies < (q.Pregnancies[1] - 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) OR Pregnancies > (q.Pregnancies[2] + 1.5 * (q.Pregnancies[2] - q.Pregnancies[1]))) AS outliers FROM q
UNION ALL
SELECT 'Glucose' AS "column", (q.Glucose[1] - 1.5 * (q.Glucose[2] - q.Glucose[1])) AS low, (q.Glucose[2] + 1.5 * (q.Glucose[2] - q.Glucose[1])) AS up, (SELECT count(*) FROM patients WHERE Glucose < (q.Glucose[1] - 1.5 * (q.Glucose[2] - q.Glucose[1])) OR Glucose > (q.Glucose[2] + 1.5 * (q.Glucose[2] - q.Glucose[1]))) AS outliers FROM q
UNION ALL
SELECT 'BloodPressure' AS "column", (q.BloodPressure[1] - 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) AS low, (q.BloodPressure[2] + 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) AS up, (SELECT count(*) FROM patients WHERE BloodPressure < (q.BloodPressure[1] - 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) OR BloodPressure > (q.BloodPressure[2] + 1.5 * (q.BloodPressure[2] - q.BloodPressure[1]))) AS outliers FROM q
UNION ALL
SELECT 'SkinThickness' AS "column", (q.SkinThickness[1] - 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) AS low, (q.SkinThickness[2] + 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) AS up, (SELECT count(*) FROM patients WHERE SkinThickness < (q.SkinThickness[1] - 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) OR SkinThickness > (q.SkinThickness[2] + 1.5 * (q.SkinThickness[2] - q.SkinThickness[1]))) AS outliers FROM q
UNION ALL
SELECT 'Insulin' AS "column", (q.Insulin[1] - 1.5 * (q.Insulin[2] - q.Insulin[1])) AS low, (q.Insulin[2] + 1.5 * (q.Insulin[2] - q.Insulin[1])) AS up, (SELECT count(*) FROM patients WHERE Insulin < (q.Insulin[1] - 1.5 * (q.Insulin[2] - q.Insulin[1])) OR Insulin > (q.Insulin[2] + 1.5 * (q.Insulin[2] - q.Insulin[1]))) AS outliers FROM q
UNION ALL
SELECT 'BMI' AS "column", (q.BMI[1] - 1.5 * (q.BMI[2] - q.BMI[1])) AS low, (q.BMI[2] + 1.5 * (q.BMI[2] - q.BMI[1])) AS up, (SELECT count(*) FROM patients WHERE BMI < (q.BMI[1] - 1.5 * (q.BMI[2] - q.BMI[1])) OR BMI > (q.BMI[2] + 1.5 * (q.BMI[2] - q.BMI[1]))) AS outliers FROM q
UNION ALL
SELECT 'DiabetesPedigreeFunction' AS "column", (q.DiabetesPedigreeFunction[1] - 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) AS low, (q.DiabetesPedigreeFunction[2] + 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) AS up, (SELECT count(*) FROM patients WHERE DiabetesPedigreeFunction < (q.DiabetesPedigreeFunction[1] - 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) OR DiabetesPedigreeFunction > (q.DiabetesPedigreeFunction[2] + 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1]))) AS outliers FROM q
UNION ALL
SELECT 'Age' AS "column", (q.Age[1] - 1.5 * (q.Age[2] - q.Age[1])) AS low, (q.Age[2] + 1.5 * (q.Age[2] - q.Age[1])) AS up, (SELECT count(*) FROM patients WHERE Age < (q.Age[1] - 1.5 * (q.Age[2] - q.Age[1])) OR Age > (q.Age[2] + 1.5 * (q.Age[2] - q.Age[1]))) AS outliers FROM q
)
