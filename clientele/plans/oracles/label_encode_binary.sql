WITH l AS (SELECT list_sort(list_distinct(list(gender))) AS gender, list_sort(list_distinct(list(Partner))) AS Partner, list_sort(list_distinct(list(Dependents))) AS Dependents, list_sort(list_distinct(list(PhoneService))) AS PhoneService, list_sort(list_distinct(list(PaperlessBilling))) AS PaperlessBilling, list_sort(list_distinct(list(Churn))) AS Churn FROM subscribers)
SELECT customerID, CAST(list_position(l.gender, s.gender) - 1 AS INTEGER) AS gender, CAST(list_position(l.Partner, s.Partner) - 1 AS INTEGER) AS Partner, CAST(list_position(l.Dependents, s.Dependents) - 1 AS INTEGER) AS Dependents, CAST(list_position(l.PhoneService, s.PhoneService) - 1 AS INTEGER) AS PhoneService, CAST(list_position(l.PaperlessBilling, s.PaperlessBilling) - 1 AS INTEGER) AS PaperlessBilling, CAST(list_position(l.Churn, s.Churn) - 1 AS INTEGER) AS Churn FROM subscribers s, l
