WITH r AS (SELECT DISTINCT * FROM reviews),
c AS (SELECT *, CAST(to_timestamp(unixReviewTime) AT TIME ZONE 'UTC' AS DATE) AS d,
  TRY_CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) AS parsed FROM r)
SELECT reviewerID, asin, reviewerName, reviewText, summary, overall, unixReviewTime, d AS review_date, day_diff, helpful_yes, total_vote
FROM c
WHERE helpful_yes >= 0 AND helpful_yes <= total_vote
  AND regexp_replace(helpful, '\s', '', 'g') = '[' || CAST(helpful_yes AS VARCHAR) || ',' || CAST(total_vote AS VARCHAR) || ']'
  AND overall IN (1, 2, 3, 4, 5) AND parsed = d
