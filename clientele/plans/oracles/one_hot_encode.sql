SELECT customerID,
  CAST(coalesce(InternetService = 'Fiber optic', false) AS INTEGER) AS InternetService_Fiber_optic,
  CAST(coalesce(InternetService = 'No', false) AS INTEGER) AS InternetService_No,
  CAST(coalesce(Contract = 'One year', false) AS INTEGER) AS Contract_One_year,
  CAST(coalesce(Contract = 'Two year', false) AS INTEGER) AS Contract_Two_year,
  CAST(coalesce(PaymentMethod = 'Credit card (automatic)', false) AS INTEGER) AS PaymentMethod_Credit_card_automatic,
  CAST(coalesce(PaymentMethod = 'Electronic check', false) AS INTEGER) AS PaymentMethod_Electronic_check,
  CAST(coalesce(PaymentMethod = 'Mailed check', false) AS INTEGER) AS PaymentMethod_Mailed_check
FROM subscribers
