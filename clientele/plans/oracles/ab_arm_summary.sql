WITH d AS (SELECT DISTINCT ON (workbook, sheet, row_no) * FROM ad_trials),
a AS (SELECT *, CASE lower(trim(sheet)) WHEN 'control group' THEN 'control' WHEN 'test group' THEN 'test' END AS arm FROM d),
c AS (SELECT * FROM a WHERE arm IS NOT NULL AND NOT (Impression IS NULL AND Click IS NULL AND Purchase IS NULL AND Earning IS NULL)),
l AS (UNPIVOT c ON Impression, Click, Purchase, Earning INTO NAME metric VALUE value)
SELECT workbook, arm, metric, count(*) AS count, avg(value) AS mean,
  CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l WHERE value IS NOT NULL GROUP BY workbook, arm, metric
