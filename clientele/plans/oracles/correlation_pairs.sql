SELECT 'Pregnancies' AS col_a, 'Glucose' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND Glucose IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE Glucose IS NOT NULL) > 0 AND var_pop(Glucose) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, Glucose) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'BloodPressure' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND BloodPressure IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE BloodPressure IS NOT NULL) > 0 AND var_pop(BloodPressure) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, BloodPressure) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'SkinThickness' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND SkinThickness IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE SkinThickness IS NOT NULL) > 0 AND var_pop(SkinThickness) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, SkinThickness) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'Insulin' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND Insulin IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE Insulin IS NOT NULL) > 0 AND var_pop(Insulin) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, Insulin) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'BMI' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND BMI IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE BMI IS NOT NULL) > 0 AND var_pop(BMI) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, BMI) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, Age) END AS corr FROM patients
UNION ALL
SELECT 'Pregnancies' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE Pregnancies IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(Pregnancies) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE Pregnancies IS NOT NULL) > 0 THEN corr(Pregnancies, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'BloodPressure' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND BloodPressure IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE BloodPressure IS NOT NULL) > 0 AND var_pop(BloodPressure) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, BloodPressure) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'SkinThickness' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND SkinThickness IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE SkinThickness IS NOT NULL) > 0 AND var_pop(SkinThickness) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, SkinThickness) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'Insulin' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND Insulin IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE Insulin IS NOT NULL) > 0 AND var_pop(Insulin) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, Insulin) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'BMI' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND BMI IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE BMI IS NOT NULL) > 0 AND var_pop(BMI) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, BMI) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, Age) END AS corr FROM patients
UNION ALL
SELECT 'Glucose' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE Glucose IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(Glucose) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE Glucose IS NOT NULL) > 0 THEN corr(Glucose, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'SkinThickness' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND SkinThickness IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE SkinThickness IS NOT NULL) > 0 AND var_pop(SkinThickness) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, SkinThickness) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'Insulin' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND Insulin IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE Insulin IS NOT NULL) > 0 AND var_pop(Insulin) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, Insulin) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'BMI' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND BMI IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE BMI IS NOT NULL) > 0 AND var_pop(BMI) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, BMI) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, Age) END AS corr FROM patients
UNION ALL
SELECT 'BloodPressure' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE BloodPressure IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(BloodPressure) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE BloodPressure IS NOT NULL) > 0 THEN corr(BloodPressure, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'SkinThickness' AS col_a, 'Insulin' AS col_b, CASE WHEN count(*) FILTER (WHERE SkinThickness IS NOT NULL AND Insulin IS NOT NULL) >= 2 AND var_pop(SkinThickness) FILTER (WHERE Insulin IS NOT NULL) > 0 AND var_pop(Insulin) FILTER (WHERE SkinThickness IS NOT NULL) > 0 THEN corr(SkinThickness, Insulin) END AS corr FROM patients
UNION ALL
SELECT 'SkinThickness' AS col_a, 'BMI' AS col_b, CASE WHEN count(*) FILTER (WHERE SkinThickness IS NOT NULL AND BMI IS NOT NULL) >= 2 AND var_pop(SkinThickness) FILTER (WHERE BMI IS NOT NULL) > 0 AND var_pop(BMI) FILTER (WHERE SkinThickness IS NOT NULL) > 0 THEN corr(SkinThickness, BMI) END AS corr FROM patients
UNION ALL
SELECT 'SkinThickness' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE SkinThickness IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(SkinThickness) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE SkinThickness IS NOT NULL) > 0 THEN corr(SkinThickness, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'SkinThickness' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE SkinThickness IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(SkinThickness) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE SkinThickness IS NOT NULL) > 0 THEN corr(SkinThickness, Age) END AS corr FROM patients
UNION ALL
SELECT 'SkinThickness' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE SkinThickness IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(SkinThickness) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE SkinThickness IS NOT NULL) > 0 THEN corr(SkinThickness, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'Insulin' AS col_a, 'BMI' AS col_b, CASE WHEN count(*) FILTER (WHERE Insulin IS NOT NULL AND BMI IS NOT NULL) >= 2 AND var_pop(Insulin) FILTER (WHERE BMI IS NOT NULL) > 0 AND var_pop(BMI) FILTER (WHERE Insulin IS NOT NULL) > 0 THEN corr(Insulin, BMI) END AS corr FROM patients
UNION ALL
SELECT 'Insulin' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE Insulin IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(Insulin) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE Insulin IS NOT NULL) > 0 THEN corr(Insulin, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'Insulin' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE Insulin IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(Insulin) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE Insulin IS NOT NULL) > 0 THEN corr(Insulin, Age) END AS corr FROM patients
UNION ALL
SELECT 'Insulin' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE Insulin IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(Insulin) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE Insulin IS NOT NULL) > 0 THEN corr(Insulin, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'BMI' AS col_a, 'DiabetesPedigreeFunction' AS col_b, CASE WHEN count(*) FILTER (WHERE BMI IS NOT NULL AND DiabetesPedigreeFunction IS NOT NULL) >= 2 AND var_pop(BMI) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE BMI IS NOT NULL) > 0 THEN corr(BMI, DiabetesPedigreeFunction) END AS corr FROM patients
UNION ALL
SELECT 'BMI' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE BMI IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(BMI) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE BMI IS NOT NULL) > 0 THEN corr(BMI, Age) END AS corr FROM patients
UNION ALL
SELECT 'BMI' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE BMI IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(BMI) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE BMI IS NOT NULL) > 0 THEN corr(BMI, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'DiabetesPedigreeFunction' AS col_a, 'Age' AS col_b, CASE WHEN count(*) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL AND Age IS NOT NULL) >= 2 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE Age IS NOT NULL) > 0 AND var_pop(Age) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 THEN corr(DiabetesPedigreeFunction, Age) END AS corr FROM patients
UNION ALL
SELECT 'DiabetesPedigreeFunction' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(DiabetesPedigreeFunction) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE DiabetesPedigreeFunction IS NOT NULL) > 0 THEN corr(DiabetesPedigreeFunction, Outcome) END AS corr FROM patients
UNION ALL
SELECT 'Age' AS col_a, 'Outcome' AS col_b, CASE WHEN count(*) FILTER (WHERE Age IS NOT NULL AND Outcome IS NOT NULL) >= 2 AND var_pop(Age) FILTER (WHERE Outcome IS NOT NULL) > 0 AND var_pop(Outcome) FILTER (WHERE Age IS NOT NULL) > 0 THEN corr(Age, Outcome) END AS corr FROM patients
