WITH r AS (SELECT Id, row_number() OVER (ORDER BY Id) - 1 AS r, count(*) OVER () AS n FROM house_sales),
k AS (SELECT Id, r, n // 5 AS q, n % 5 AS rem FROM r)
SELECT Id, CAST(CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END AS INTEGER) AS fold FROM k
