SELECT "column", count, mean, CASE WHEN count >= 2 THEN std END AS std, min, q[1] AS q25, q[2] AS q50, q[3] AS q75, max FROM (
SELECT 'MSSubClass' AS "column", count(MSSubClass) AS count, avg(MSSubClass) AS mean, stddev_samp(MSSubClass) AS std, min(MSSubClass)::DOUBLE AS min, quantile_cont(MSSubClass, [0.25, 0.5, 0.75]) AS q, max(MSSubClass)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'LotFrontage' AS "column", count(LotFrontage) AS count, avg(LotFrontage) AS mean, stddev_samp(LotFrontage) AS std, min(LotFrontage)::DOUBLE AS min, quantile_cont(LotFrontage, [0.25, 0.5, 0.75]) AS q, max(LotFrontage)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'LotArea' AS "column", count(LotArea) AS count, avg(LotArea) AS mean, stddev_samp(LotArea) AS std, min(LotArea)::DOUBLE AS min, quantile_cont(LotArea, [0.25, 0.5, 0.75]) AS q, max(LotArea)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'OverallQual' AS "column", count(OverallQual) AS count, avg(OverallQual) AS mean, stddev_samp(OverallQual) AS std, min(OverallQual)::DOUBLE AS min, quantile_cont(OverallQual, [0.25, 0.5, 0.75]) AS q, max(OverallQual)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'OverallCond' AS "column", count(OverallCond) AS count, avg(OverallCond) AS mean, stddev_samp(OverallCond) AS std, min(OverallCond)::DOUBLE AS min, quantile_cont(OverallCond, [0.25, 0.5, 0.75]) AS q, max(OverallCond)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'YearBuilt' AS "column", count(YearBuilt) AS count, avg(YearBuilt) AS mean, stddev_samp(YearBuilt) AS std, min(YearBuilt)::DOUBLE AS min, quantile_cont(YearBuilt, [0.25, 0.5, 0.75]) AS q, max(YearBuilt)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'YearRemodAdd' AS "column", count(YearRemodAdd) AS count, avg(YearRemodAdd) AS mean, stddev_samp(YearRemodAdd) AS std, min(YearRemodAdd)::DOUBLE AS min, quantile_cont(YearRemodAdd, [0.25, 0.5, 0.75]) AS q, max(YearRemodAdd)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'GrLivArea' AS "column", count(GrLivArea) AS count, avg(GrLivArea) AS mean, stddev_samp(GrLivArea) AS std, min(GrLivArea)::DOUBLE AS min, quantile_cont(GrLivArea, [0.25, 0.5, 0.75]) AS q, max(GrLivArea)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'TotalBsmtSF' AS "column", count(TotalBsmtSF) AS count, avg(TotalBsmtSF) AS mean, stddev_samp(TotalBsmtSF) AS std, min(TotalBsmtSF)::DOUBLE AS min, quantile_cont(TotalBsmtSF, [0.25, 0.5, 0.75]) AS q, max(TotalBsmtSF)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'GarageCars' AS "column", count(GarageCars) AS count, avg(GarageCars) AS mean, stddev_samp(GarageCars) AS std, min(GarageCars)::DOUBLE AS min, quantile_cont(GarageCars, [0.25, 0.5, 0.75]) AS q, max(GarageCars)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'FullBath' AS "column", count(FullBath) AS count, avg(FullBath) AS mean, stddev_samp(FullBath) AS std, min(FullBath)::DOUBLE AS min, quantile_cont(FullBath, [0.25, 0.5, 0.75]) AS q, max(FullBath)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'BedroomAbvGr' AS "column", count(BedroomAbvGr) AS count, avg(BedroomAbvGr) AS mean, stddev_samp(BedroomAbvGr) AS std, min(BedroomAbvGr)::DOUBLE AS min, quantile_cont(BedroomAbvGr, [0.25, 0.5, 0.75]) AS q, max(BedroomAbvGr)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'MoSold' AS "column", count(MoSold) AS count, avg(MoSold) AS mean, stddev_samp(MoSold) AS std, min(MoSold)::DOUBLE AS min, quantile_cont(MoSold, [0.25, 0.5, 0.75]) AS q, max(MoSold)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'YrSold' AS "column", count(YrSold) AS count, avg(YrSold) AS mean, stddev_samp(YrSold) AS std, min(YrSold)::DOUBLE AS min, quantile_cont(YrSold, [0.25, 0.5, 0.75]) AS q, max(YrSold)::DOUBLE AS max FROM house_sales
UNION ALL
SELECT 'SalePrice' AS "column", count(SalePrice) AS count, avg(SalePrice) AS mean, stddev_samp(SalePrice) AS std, min(SalePrice)::DOUBLE AS min, quantile_cont(SalePrice, [0.25, 0.5, 0.75]) AS q, max(SalePrice)::DOUBLE AS max FROM house_sales
)
