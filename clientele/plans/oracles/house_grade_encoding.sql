WITH stack AS (SELECT Id, true AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, SalePrice FROM house_sales UNION ALL SELECT Id, false AS labelled, MSSubClass, MSZoning, LotFrontage, LotArea, Neighborhood, OverallQual, OverallCond, YearBuilt, YearRemodAdd, GrLivArea, TotalBsmtSF, GarageCars, FullBath, BedroomAbvGr, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC, MoSold, YrSold, SaleCondition, CAST(NULL AS DOUBLE) AS SalePrice FROM house_listings), m_ExterQual AS (SELECT ExterQual AS v FROM stack WHERE ExterQual IS NOT NULL GROUP BY ExterQual ORDER BY count(*) DESC, ExterQual LIMIT 1), m_ExterCond AS (SELECT ExterCond AS v FROM stack WHERE ExterCond IS NOT NULL GROUP BY ExterCond ORDER BY count(*) DESC, ExterCond LIMIT 1), m_BsmtQual AS (SELECT BsmtQual AS v FROM stack WHERE BsmtQual IS NOT NULL GROUP BY BsmtQual ORDER BY count(*) DESC, BsmtQual LIMIT 1), m_BsmtCond AS (SELECT BsmtCond AS v FROM stack WHERE BsmtCond IS NOT NULL GROUP BY BsmtCond ORDER BY count(*) DESC, BsmtCond LIMIT 1), m_HeatingQC AS (SELECT HeatingQC AS v FROM stack WHERE HeatingQC IS NOT NULL GROUP BY HeatingQC ORDER BY count(*) DESC, HeatingQC LIMIT 1), m_KitchenQual AS (SELECT KitchenQual AS v FROM stack WHERE KitchenQual IS NOT NULL GROUP BY KitchenQual ORDER BY count(*) DESC, KitchenQual LIMIT 1), m_FireplaceQu AS (SELECT FireplaceQu AS v FROM stack WHERE FireplaceQu IS NOT NULL GROUP BY FireplaceQu ORDER BY count(*) DESC, FireplaceQu LIMIT 1), m_GarageQual AS (SELECT GarageQual AS v FROM stack WHERE GarageQual IS NOT NULL GROUP BY GarageQual ORDER BY count(*) DESC, GarageQual LIMIT 1), m_GarageCond AS (SELECT GarageCond AS v FROM stack WHERE GarageCond IS NOT NULL GROUP BY GarageCond ORDER BY count(*) DESC, GarageCond LIMIT 1), m_PoolQC AS (SELECT PoolQC AS v FROM stack WHERE PoolQC IS NOT NULL GROUP BY PoolQC ORDER BY count(*) DESC, PoolQC LIMIT 1)
SELECT Id, CAST(CASE coalesce(ExterQual, (SELECT v FROM m_ExterQual)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS ExterQual, CAST(CASE coalesce(ExterCond, (SELECT v FROM m_ExterCond)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS ExterCond, CAST(CASE coalesce(BsmtQual, (SELECT v FROM m_BsmtQual)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS BsmtQual, CAST(CASE coalesce(BsmtCond, (SELECT v FROM m_BsmtCond)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS BsmtCond, CAST(CASE coalesce(HeatingQC, (SELECT v FROM m_HeatingQC)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS HeatingQC, CAST(CASE coalesce(KitchenQual, (SELECT v FROM m_KitchenQual)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS KitchenQual, CAST(CASE coalesce(FireplaceQu, (SELECT v FROM m_FireplaceQu)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS FireplaceQu, CAST(CASE coalesce(GarageQual, (SELECT v FROM m_GarageQual)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS GarageQual, CAST(CASE coalesce(GarageCond, (SELECT v FROM m_GarageCond)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS GarageCond, CAST(CASE coalesce(PoolQC, (SELECT v FROM m_PoolQC)) WHEN 'Po' THEN 1 WHEN 'Fa' THEN 2 WHEN 'TA' THEN 3 WHEN 'Gd' THEN 4 WHEN 'Ex' THEN 5 END AS INTEGER) AS PoolQC FROM stack
