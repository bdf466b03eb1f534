WITH m AS (SELECT Neighborhood, quantile_cont(SalePrice, 0.5) AS pred FROM house_sales GROUP BY Neighborhood),
j AS (SELECT SalePrice AS y, pred FROM house_sales JOIN m USING (Neighborhood)),
a AS (SELECT count(*) AS n, sum((y - pred) * (y - pred)) AS sse, sum(abs(y - pred)) AS sae, var_pop(y) AS vy FROM j)
SELECT n, 1 - sse / (vy * n) AS r2, sse / n AS mse, sqrt(sse / n) AS rmse, sae / n AS mae FROM a
