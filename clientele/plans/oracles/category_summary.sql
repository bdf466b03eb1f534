SELECT 'gender' AS "column", CAST(gender AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'SeniorCitizen' AS "column", CAST(SeniorCitizen AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE SeniorCitizen IS NOT NULL GROUP BY SeniorCitizen
UNION ALL
SELECT 'Partner' AS "column", CAST(Partner AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE Partner IS NOT NULL GROUP BY Partner
UNION ALL
SELECT 'Dependents' AS "column", CAST(Dependents AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE Dependents IS NOT NULL GROUP BY Dependents
UNION ALL
SELECT 'PhoneService' AS "column", CAST(PhoneService AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE PhoneService IS NOT NULL GROUP BY PhoneService
UNION ALL
SELECT 'MultipleLines' AS "column", CAST(MultipleLines AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE MultipleLines IS NOT NULL GROUP BY MultipleLines
UNION ALL
SELECT 'InternetService' AS "column", CAST(InternetService AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE InternetService IS NOT NULL GROUP BY InternetService
UNION ALL
SELECT 'OnlineSecurity' AS "column", CAST(OnlineSecurity AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE OnlineSecurity IS NOT NULL GROUP BY OnlineSecurity
UNION ALL
SELECT 'OnlineBackup' AS "column", CAST(OnlineBackup AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE OnlineBackup IS NOT NULL GROUP BY OnlineBackup
UNION ALL
SELECT 'DeviceProtection' AS "column", CAST(DeviceProtection AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE DeviceProtection IS NOT NULL GROUP BY DeviceProtection
UNION ALL
SELECT 'TechSupport' AS "column", CAST(TechSupport AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE TechSupport IS NOT NULL GROUP BY TechSupport
UNION ALL
SELECT 'StreamingTV' AS "column", CAST(StreamingTV AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE StreamingTV IS NOT NULL GROUP BY StreamingTV
UNION ALL
SELECT 'StreamingMovies' AS "column", CAST(StreamingMovies AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE StreamingMovies IS NOT NULL GROUP BY StreamingMovies
UNION ALL
SELECT 'Contract' AS "column", CAST(Contract AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE Contract IS NOT NULL GROUP BY Contract
UNION ALL
SELECT 'PaperlessBilling' AS "column", CAST(PaperlessBilling AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE PaperlessBilling IS NOT NULL GROUP BY PaperlessBilling
UNION ALL
SELECT 'PaymentMethod' AS "column", CAST(PaymentMethod AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
UNION ALL
SELECT 'Churn' AS "column", CAST(Churn AS VARCHAR) AS level, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM subscribers) AS ratio FROM subscribers WHERE Churn IS NOT NULL GROUP BY Churn
