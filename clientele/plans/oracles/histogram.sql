WITH v AS (
SELECT 'Pregnancies' AS "column", CAST(Pregnancies AS DOUBLE) AS x FROM patients WHERE Pregnancies IS NOT NULL
UNION ALL
SELECT 'Glucose' AS "column", CAST(Glucose AS DOUBLE) AS x FROM patients WHERE Glucose IS NOT NULL
UNION ALL
SELECT 'BloodPressure' AS "column", CAST(BloodPressure AS DOUBLE) AS x FROM patients WHERE BloodPressure IS NOT NULL
UNION ALL
SELECT 'SkinThickness' AS "column", CAST(SkinThickness AS DOUBLE) AS x FROM patients WHERE SkinThickness IS NOT NULL
UNION ALL
SELECT 'Insulin' AS "column", CAST(Insulin AS DOUBLE) AS x FROM patients WHERE Insulin IS NOT NULL
UNION ALL
SELECT 'BMI' AS "column", CAST(BMI AS DOUBLE) AS x FROM patients WHERE BMI IS NOT NULL
UNION ALL
SELECT 'DiabetesPedigreeFunction' AS "column", CAST(DiabetesPedigreeFunction AS DOUBLE) AS x FROM patients WHERE DiabetesPedigreeFunction IS NOT NULL
UNION ALL
SELECT 'Age' AS "column", CAST(Age AS DOUBLE) AS x FROM patients WHERE Age IS NOT NULL
), s AS (SELECT "column", min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS width FROM v GROUP BY "column"),
b AS (SELECT v."column", CAST(CASE WHEN width = 0 THEN 1 ELSE least(floor((x - lo) / width) + 1, 20) END AS INTEGER) AS bin
      FROM v JOIN s USING ("column")),
c AS (SELECT "column", bin, count(*) AS n FROM b GROUP BY "column", bin),
g AS (SELECT s.*, CAST(r.bin AS INTEGER) AS bin FROM s, range(1, 21) r(bin))
SELECT g."column", g.bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
