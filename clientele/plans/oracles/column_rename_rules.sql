SELECT customerID AS CUSTOMERID, gender AS GENDER, SeniorCitizen AS NUM_SENIORCITIZEN, Partner AS PARTNER, Dependents AS DEPENDENTS,
  tenure AS NUM_TENURE, PhoneService AS PHONESERVICE, MultipleLines AS MULTIPLELINES, InternetService AS INTERNETSERVICE,
  OnlineSecurity AS ONLINESECURITY, OnlineBackup AS ONLINEBACKUP, DeviceProtection AS DEVICEPROTECTION, TechSupport AS TECHSUPPORT,
  StreamingTV AS STREAMINGTV, StreamingMovies AS STREAMINGMOVIES, Contract AS CONTRACT, PaperlessBilling AS PAPERLESSBILLING,
  PaymentMethod AS PAYMENTMETHOD, MonthlyCharges AS NUM_MONTHLYCHARGES, TotalCharges AS TOTALCHARGES, Churn AS CHURN
FROM subscribers
