WITH d AS (SELECT DISTINCT ON (workbook, sheet, row_no) * FROM ad_trials),
a AS (SELECT *, CASE lower(trim(sheet)) WHEN 'control group' THEN 'control' WHEN 'test group' THEN 'test' END AS arm FROM d)
SELECT workbook, arm, row_no, Impression, Click, Purchase, Earning FROM a
WHERE arm IS NOT NULL AND NOT (Impression IS NULL AND Click IS NULL AND Purchase IS NULL AND Earning IS NULL)
