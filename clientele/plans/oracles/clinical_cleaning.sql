WITH mins AS (SELECT min(Glucose) AS Glucose, min(BloodPressure) AS BloodPressure, min(SkinThickness) AS SkinThickness, min(Insulin) AS Insulin, min(BMI) AS BMI, min(DiabetesPedigreeFunction) AS DiabetesPedigreeFunction, min(Age) AS Age FROM patients),
s1 AS (SELECT patient_id, CAST(Pregnancies AS DOUBLE) AS Pregnancies, CASE WHEN mins.Glucose = 0 AND p.Glucose = 0 THEN NULL ELSE CAST(p.Glucose AS DOUBLE) END AS Glucose, CASE WHEN mins.BloodPressure = 0 AND p.BloodPressure = 0 THEN NULL ELSE CAST(p.BloodPressure AS DOUBLE) END AS BloodPressure, CASE WHEN mins.SkinThickness = 0 AND p.SkinThickness = 0 THEN NULL ELSE CAST(p.SkinThickness AS DOUBLE) END AS SkinThickness, CASE WHEN mins.Insulin = 0 AND p.Insulin = 0 THEN NULL ELSE CAST(p.Insulin AS DOUBLE) END AS Insulin, CASE WHEN mins.BMI = 0 AND p.BMI = 0 THEN NULL ELSE CAST(p.BMI AS DOUBLE) END AS BMI, CASE WHEN mins.DiabetesPedigreeFunction = 0 AND p.DiabetesPedigreeFunction = 0 THEN NULL ELSE CAST(p.DiabetesPedigreeFunction AS DOUBLE) END AS DiabetesPedigreeFunction, CASE WHEN mins.Age = 0 AND p.Age = 0 THEN NULL ELSE CAST(p.Age AS DOUBLE) END AS Age, Outcome FROM patients p, mins),
med AS (SELECT quantile_cont(Glucose, 0.5) AS Glucose, quantile_cont(BloodPressure, 0.5) AS BloodPressure, quantile_cont(SkinThickness, 0.5) AS SkinThickness, quantile_cont(Insulin, 0.5) AS Insulin, quantile_cont(BMI, 0.5) AS BMI, quantile_cont(DiabetesPedigreeFunction, 0.5) AS DiabetesPedigreeFunction, quantile_cont(Age, 0.5) AS Age FROM s1),
s2 AS (SELECT patient_id, Pregnancies, coalesce(s1.Glucose, med.Glucose) AS Glucose, coalesce(s1.BloodPressure, med.BloodPressure) AS BloodPressure, coalesce(s1.SkinThickness, med.SkinThickness) AS SkinThickness, coalesce(s1.Insulin, med.Insulin) AS Insulin, coalesce(s1.BMI, med.BMI) AS BMI, coalesce(s1.DiabetesPedigreeFunction, med.DiabetesPedigreeFunction) AS DiabetesPedigreeFunction, coalesce(s1.Age, med.Age) AS Age, Outcome FROM s1, med),
q AS (SELECT quantile_cont(Pregnancies, [0.05, 0.95]) AS Pregnancies, quantile_cont(Glucose, [0.05, 0.95]) AS Glucose, quantile_cont(BloodPressure, [0.05, 0.95]) AS BloodPressure, quantile_cont(SkinThickness, [0.05, 0.95]) AS SkinThickness, quantile_cont(Insulin, [0.05, 0.95]) AS Insulin, quantile_cont(BMI, [0.05, 0.95]) AS BMI, quantile_cont(DiabetesPedigreeFunction, [0.05, 0.95]) AS DiabetesPedigreeFunction, quantile_cont(Age, [0.05, 0.95]) AS Age FROM s2),
c AS (SELECT patient_id, CASE WHEN s2.Pregnancies < (q.Pregnancies[1] - 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) THEN (q.Pregnancies[1] - 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) WHEN s2.Pregnancies > (q.Pregnancies[2] + 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) THEN (q.Pregnancies[2] + 1.5 * (q.Pregnancies[2] - q.Pregnancies[1])) ELSE s2.Pregnancies END AS Pregnancies, CASE WHEN s2.Glucose < (q.Glucose[1] - 1.5 * (q.Glucose[2] - q.Glucose[1])) THEN (q.Glucose[1] - 1.5 * (q.Glucose[2] - q.Glucose[1])) WHEN s2.Glucose > (q.Glucose[2] + 1.5 * (q.Glucose[2] - q.Glucose[1])) THEN (q.Glucose[2] + 1.5 * (q.Glucose[2] - q.Glucose[1])) ELSE s2.Glucose END AS Glucose, CASE WHEN s2.BloodPressure < (q.BloodPressure[1] - 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) THEN (q.BloodPressure[1] - 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) WHEN s2.BloodPressure > (q.BloodPressure[2] + 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) THEN (q.BloodPressure[2] + 1.5 * (q.BloodPressure[2] - q.BloodPressure[1])) ELSE s2.BloodPressure END AS BloodPressure, CASE WHEN s2.SkinThickness < (q.SkinThickness[1] - 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) THEN (q.SkinThickness[1] - 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) WHEN s2.SkinThickness > (q.SkinThickness[2] + 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) THEN (q.SkinThickness[2] + 1.5 * (q.SkinThickness[2] - q.SkinThickness[1])) ELSE s2.SkinThickness END AS SkinThickness, CASE WHEN s2.Insulin < (q.Insulin[1] - 1.5 * (q.Insulin[2] - q.Insulin[1])) THEN (q.Insulin[1] - 1.5 * (q.Insulin[2] - q.Insulin[1])) WHEN s2.Insulin > (q.Insulin[2] + 1.5 * (q.Insulin[2] - q.Insulin[1])) THEN (q.Insulin[2] + 1.5 * (q.Insulin[2] - q.Insulin[1])) ELSE s2.Insulin END AS Insulin, CASE WHEN s2.BMI < (q.BMI[1] - 1.5 * (q.BMI[2] - q.BMI[1])) THEN (q.BMI[1] - 1.5 * (q.BMI[2] - q.BMI[1])) WHEN s2.BMI > (q.BMI[2] + 1.5 * (q.BMI[2] - q.BMI[1])) THEN (q.BMI[2] + 1.5 * (q.BMI[2] - q.BMI[1])) ELSE s2.BMI END AS BMI, CASE WHEN s2.DiabetesPedigreeFunction < (q.DiabetesPedigreeFunction[1] - 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) THEN (q.DiabetesPedigreeFunction[1] - 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) WHEN s2.DiabetesPedigreeFunction > (q.DiabetesPedigreeFunction[2] + 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) THEN (q.DiabetesPedigreeFunction[2] + 1.5 * (q.DiabetesPedigreeFunction[2] - q.DiabetesPedigreeFunction[1])) ELSE s2.DiabetesPedigreeFunction END AS DiabetesPedigreeFunction, CASE WHEN s2.Age < (q.Age[1] - 1.5 * (q.Age[2] - q.Age[1])) THEN (q.Age[1] - 1.5 * (q.Age[2] - q.Age[1])) WHEN s2.Age > (q.Age[2] + 1.5 * (q.Age[2] - q.Age[1])) THEN (q.Age[2] + 1.5 * (q.Age[2] - q.Age[1])) ELSE s2.Age END AS Age, CAST(Outcome AS INTEGER) AS Outcome FROM s2, q)
SELECT * FROM c
