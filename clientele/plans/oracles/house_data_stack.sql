WITH stack AS (SELECT Id, true AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, SalePrice FROM house_sales UNION ALL SELECT Id, false AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, CAST(NULL AS DOUBLE) AS SalePrice FROM house_listings)
SELECT * FROM stack
