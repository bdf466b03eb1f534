WITH stack AS (SELECT Id, true AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, SalePrice FROM house_sales UNION ALL SELECT Id, false AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, CAST(NULL AS DOUBLE) AS SalePrice FROM house_listings), r AS (
SELECT 'MSSubClass' AS "column", count(*) - count(MSSubClass) AS n_miss, round_even(100.0 * (count(*) - count(MSSubClass)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'MSZoning' AS "column", count(*) - count(MSZoning) AS n_miss, round_even(100.0 * (count(*) - count(MSZoning)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'LotFrontage' AS "column", count(*) - count(LotFrontage) AS n_miss, round_even(100.0 * (count(*) - count(LotFrontage)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'LotArea' AS "column", count(*) - count(LotArea) AS n_miss, round_even(100.0 * (count(*) - count(LotArea)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'Neighborhood' AS "column", count(*) - count(Neighborhood) AS n_miss, round_even(100.0 * (count(*) - count(Neighborhood)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'OverallQual' AS "column", count(*) - count(OverallQual) AS n_miss, round_even(100.0 * (count(*) - count(OverallQual)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'OverallCond' AS "column", count(*) - count(OverallCond) AS n_miss, round_even(100.0 * (count(*) - count(OverallCond)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'YearBuilt' AS "column", count(*) - count(YearBuilt) AS n_miss, round_even(100.0 * (count(*) - count(YearBuilt)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'YearRemodAdd' AS "column", count(*) - count(YearRemodAdd) AS n_miss, round_even(100.0 * (count(*) - count(YearRemodAdd)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'GrLivArea' AS "column", count(*) - count(GrLivArea) AS n_miss, round_even(100.0 * (count(*) - count(GrLivArea)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'TotalBsmtSF' AS "column", count(*) - count(TotalBsmtSF) AS n_miss, round_even(100.0 * (count(*) - count(TotalBsmtSF)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'GarageCars' AS "column", count(*) - count(GarageCars) AS n_miss, round_even(100.0 * (count(*) - count(GarageCars)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'FullBath' AS "column", count(*) - count(FullBath) AS n_miss, round_even(100.0 * (count(*) - count(FullBath)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'BedroomAbvGr' AS "column", count(*) - count(BedroomAbvGr) AS n_miss, round_even(100.0 * (count(*) - count(BedroomAbvGr)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'ExterQual' AS "column", count(*) - count(ExterQual) AS n_miss, round_even(100.0 * (count(*) - count(ExterQual)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'ExterCond' AS "column", count(*) - count(ExterCond) AS n_miss, round_even(100.0 * (count(*) - count(ExterCond)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'BsmtQual' AS "column", count(*) - count(BsmtQual) AS n_miss, round_even(100.0 * (count(*) - count(BsmtQual)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'BsmtCond' AS "column", count(*) - count(BsmtCond) AS n_miss, round_even(100.0 * (count(*) - count(BsmtCond)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'HeatingQC' AS "column", count(*) - count(HeatingQC) AS n_miss, round_even(100.0 * (count(*) - count(HeatingQC)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'KitchenQual' AS "column", count(*) - count(KitchenQual) AS n_miss, round_even(100.0 * (count(*) - count(KitchenQual)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'FireplaceQu' AS "column", count(*) - count(FireplaceQu) AS n_miss, round_even(100.0 * (count(*) - count(FireplaceQu)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'GarageQual' AS "column", count(*) - count(GarageQual) AS n_miss, round_even(100.0 * (count(*) - count(GarageQual)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'GarageCond' AS "column", count(*) - count(GarageCond) AS n_miss, round_even(100.0 * (count(*) - count(GarageCond)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'PoolQC' AS "column", count(*) - count(PoolQC) AS n_miss, round_even(100.0 * (count(*) - count(PoolQC)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'MoSold' AS "column", count(*) - count(MoSold) AS n_miss, round_even(100.0 * (count(*) - count(MoSold)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'YrSold' AS "column", count(*) - count(YrSold) AS n_miss, round_even(100.0 * (count(*) - count(YrSold)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'SaleCondition' AS "column", count(*) - count(SaleCondition) AS n_miss, round_even(100.0 * (count(*) - count(SaleCondition)) / count(*), 2) AS ratio FROM stack
UNION ALL
SELECT 'SalePrice' AS "column", count(*) - count(SalePrice) AS n_miss, round_even(100.0 * (count(*) - count(SalePrice)) / count(*), 2) AS ratio FROM stack
)
SELECT * FROM r WHERE n_miss > 0
