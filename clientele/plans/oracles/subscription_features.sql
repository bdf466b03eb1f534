SELECT customerID,
  coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), 0.0) AS total_charges,
  CASE WHEN tenure > -1 AND tenure <= 12 THEN '0-1 year' WHEN tenure > 12 AND tenure <= 24 THEN '1-2 year'
       WHEN tenure > 24 AND tenure <= 48 THEN '2-4 year' WHEN tenure > 48 AND tenure <= 72 THEN '4-6 year' END AS TenureCat,
  CASE PaymentMethod WHEN 'Electronic check' THEN 'electronic' WHEN 'Bank transfer (automatic)' THEN 'automatic'
       WHEN 'Credit card (automatic)' THEN 'automatic' WHEN 'Mailed check' THEN 'manual' ELSE PaymentMethod END AS PaymentType,
  CAST((OnlineBackup = 'Yes')::INT + (OnlineSecurity = 'Yes')::INT + (DeviceProtection = 'Yes')::INT + (TechSupport = 'Yes')::INT
       + (StreamingTV = 'Yes')::INT + (StreamingMovies = 'Yes')::INT AS INTEGER) AS NumServices,
  ln(1 + coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), 0.0)) AS TotalCharges_log,
  CAST(CASE WHEN InternetService = 'No' THEN 0 ELSE 1 END AS INTEGER) AS Has_Internet,
  CAST(CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS INTEGER) AS churn
FROM subscribers
