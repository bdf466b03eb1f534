WITH stack AS (SELECT Id, true AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, SalePrice FROM house_sales UNION ALL SELECT Id, false AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, CAST(NULL AS DOUBLE) AS SalePrice FROM house_listings), r AS (
SELECT 'MSSubClass' AS "column", true AS is_text, count(DISTINCT MSSubClass) AS d FROM stack
UNION ALL
SELECT 'MSZoning' AS "column", true AS is_text, count(DISTINCT MSZoning) AS d FROM stack
UNION ALL
SELECT 'LotFrontage' AS "column", false AS is_text, count(DISTINCT LotFrontage) AS d FROM stack
UNION ALL
SELECT 'LotArea' AS "column", false AS is_text, count(DISTINCT LotArea) AS d FROM stack
UNION ALL
SELECT 'Neighborhood' AS "column", true AS is_text, count(DISTINCT Neighborhood) AS d FROM stack
UNION ALL
SELECT 'OverallQual' AS "column", false AS is_text, count(DISTINCT OverallQual) AS d FROM stack
UNION ALL
SELECT 'OverallCond' AS "column", false AS is_text, count(DISTINCT OverallCond) AS d FROM stack
UNION ALL
SELECT 'YearBuilt' AS "column", false AS is_text, count(DISTINCT YearBuilt) AS d FROM stack
UNION ALL
SELECT 'YearRemodAdd' AS "column", false AS is_text, count(DISTINCT YearRemodAdd) AS d FROM stack
UNION ALL
SELECT 'GrLivArea' AS "column", false AS is_text, count(DISTINCT GrLivArea) AS d FROM stack
UNION ALL
SELECT 'TotalBsmtSF' AS "column", false AS is_text, count(DISTINCT TotalBsmtSF) AS d FROM stack
UNION ALL
SELECT 'GarageCars' AS "column", false AS is_text, count(DISTINCT GarageCars) AS d FROM stack
UNION ALL
SELECT 'FullBath' AS "column", false AS is_text, count(DISTINCT FullBath) AS d FROM stack
UNION ALL
SELECT 'BedroomAbvGr' AS "column", false AS is_text, count(DISTINCT BedroomAbvGr) AS d FROM stack
UNION ALL
SELECT 'ExterQual' AS "column", true AS is_text, count(DISTINCT ExterQual) AS d FROM stack
UNION ALL
SELECT 'ExterCond' AS "column", true AS is_text, count(DISTINCT ExterCond) AS d FROM stack
UNION ALL
SELECT 'BsmtQual' AS "column", true AS is_text, count(DISTINCT BsmtQual) AS d FROM stack
UNION ALL
SELECT 'BsmtCond' AS "column", true AS is_text, count(DISTINCT BsmtCond) AS d FROM stack
UNION ALL
SELECT 'HeatingQC' AS "column", true AS is_text, count(DISTINCT HeatingQC) AS d FROM stack
UNION ALL
SELECT 'KitchenQual' AS "column", true AS is_text, count(DISTINCT KitchenQual) AS d FROM stack
UNION ALL
SELECT 'FireplaceQu' AS "column", true AS is_text, count(DISTINCT FireplaceQu) AS d FROM stack
UNION ALL
SELECT 'GarageQual' AS "column", true AS is_text, count(DISTINCT GarageQual) AS d FROM stack
UNION ALL
SELECT 'GarageCond' AS "column", true AS is_text, count(DISTINCT GarageCond) AS d FROM stack
UNION ALL
SELECT 'PoolQC' AS "column", true AS is_text, count(DISTINCT PoolQC) AS d FROM stack
UNION ALL
SELECT 'MoSold' AS "column", true AS is_text, count(DISTINCT MoSold) AS d FROM stack
UNION ALL
SELECT 'YrSold' AS "column", true AS is_text, count(DISTINCT YrSold) AS d FROM stack
UNION ALL
SELECT 'SaleCondition' AS "column", true AS is_text, count(DISTINCT SaleCondition) AS d FROM stack
UNION ALL
SELECT 'SalePrice' AS "column", false AS is_text, count(DISTINCT SalePrice) AS d FROM stack
)
SELECT "column", CASE WHEN is_text AND d > 20 THEN 'cat_but_car' WHEN is_text THEN 'cat' WHEN d < 10 THEN 'cat' ELSE 'num' END AS role, d AS "distinct" FROM r
