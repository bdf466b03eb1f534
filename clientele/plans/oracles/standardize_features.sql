WITH m AS (SELECT avg(Pregnancies) AS m_Pregnancies, stddev_pop(Pregnancies) AS s_Pregnancies, avg(Glucose) AS m_Glucose, stddev_pop(Glucose) AS s_Glucose, avg(BloodPressure) AS m_BloodPressure, stddev_pop(BloodPressure) AS s_BloodPressure, avg(SkinThickness) AS m_SkinThickness, stddev_pop(SkinThickness) AS s_SkinThickness, avg(Insulin) AS m_Insulin, stddev_pop(Insulin) AS s_Insulin, avg(BMI) AS m_BMI, stddev_pop(BMI) AS s_BMI, avg(DiabetesPedigreeFunction) AS m_DiabetesPedigreeFunction, stddev_pop(DiabetesPedigreeFunction) AS s_DiabetesPedigreeFunction, avg(Age) AS m_Age, stddev_pop(Age) AS s_Age FROM patients)
SELECT patient_id, CASE WHEN Pregnancies IS NULL THEN NULL WHEN s_Pregnancies = 0 THEN 0.0 ELSE (Pregnancies - m_Pregnancies) / s_Pregnancies END AS Pregnancies, CASE WHEN Glucose IS NULL THEN NULL WHEN s_Glucose = 0 THEN 0.0 ELSE (Glucose - m_Glucose) / s_Glucose END AS Glucose, CASE WHEN BloodPressure IS NULL THEN NULL WHEN s_BloodPressure = 0 THEN 0.0 ELSE (BloodPressure - m_BloodPressure) / s_BloodPressure END AS BloodPressure, CASE WHEN SkinThickness IS NULL THEN NULL WHEN s_SkinThickness = 0 THEN 0.0 ELSE (SkinThickness - m_SkinThickness) / s_SkinThickness END AS SkinThickness, CASE WHEN Insulin IS NULL THEN NULL WHEN s_Insulin = 0 THEN 0.0 ELSE (Insulin - m_Insulin) / s_Insulin END AS Insulin, CASE WHEN BMI IS NULL THEN NULL WHEN s_BMI = 0 THEN 0.0 ELSE (BMI - m_BMI) / s_BMI END AS BMI, CASE WHEN DiabetesPedigreeFunction IS NULL THEN NULL WHEN s_DiabetesPedigreeFunction = 0 THEN 0.0 ELSE (DiabetesPedigreeFunction - m_DiabetesPedigreeFunction) / s_DiabetesPedigreeFunction END AS DiabetesPedigreeFunction, CASE WHEN Age IS NULL THEN NULL WHEN s_Age = 0 THEN 0.0 ELSE (Age - m_Age) / s_Age END AS Age FROM patients, m
