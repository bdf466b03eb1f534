WITH stack AS (SELECT Id, true AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, SalePrice FROM house_sales UNION ALL SELECT Id, false AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, CAST(NULL AS DOUBLE) AS SalePrice FROM house_listings), med AS (SELECT quantile_cont(LotFrontage, 0.5) lf, quantile_cont(TotalBsmtSF, 0.5) tb, quantile_cont(GarageCars, 0.5) gc FROM stack), m_MSZoning AS (SELECT MSZoning AS v FROM stack WHERE MSZoning IS NOT NULL GROUP BY MSZoning ORDER BY count(*) DESC, MSZoning LIMIT 1), m_KitchenQual AS (SELECT KitchenQual AS v FROM stack WHERE KitchenQual IS NOT NULL GROUP BY KitchenQual ORDER BY count(*) DESC, KitchenQual LIMIT 1)
SELECT Id, coalesce(LotFrontage, med.lf) AS LotFrontage, coalesce(TotalBsmtSF, med.tb) AS TotalBsmtSF, coalesce(GarageCars, med.gc) AS GarageCars, coalesce(MSZoning, (SELECT v FROM m_MSZoning)) AS MSZoning, coalesce(KitchenQual, (SELECT v FROM m_KitchenQual)) AS KitchenQual FROM stack, med
