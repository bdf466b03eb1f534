SELECT Contract, InternetService, count(*) AS customers, avg(MonthlyCharges) AS mean_monthly, avg(tenure) AS mean_tenure,
  avg(CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END) AS churn_share,
  sum(coalesce(TRY_CAST(trim(TotalCharges) AS DOUBLE), 0.0)) AS total_charges
FROM subscribers GROUP BY Contract, InternetService
