WITH d AS (SELECT DISTINCT * FROM ratings), n AS (SELECT count(*) AS n FROM d),
cnt AS (SELECT movieId, count(*) AS ratings FROM d GROUP BY movieId),
kept AS (SELECT movieId FROM cnt, n WHERE ratings > n.n / 20000.0),
mx AS (SELECT userId, movieId, avg(rating) AS rating FROM d WHERE movieId IN (SELECT movieId FROM kept) GROUP BY userId, movieId),
t AS (SELECT DISTINCT userId AS target_user FROM rec_requests),
tr AS (SELECT mx.userId AS target_user, movieId, rating AS tr FROM mx JOIN t ON mx.userId = t.target_user),
sz AS (SELECT target_user, count(*) AS target_movies FROM tr GROUP BY target_user),
pr AS (SELECT tr.target_user, mx.userId, count(*) AS shared,
  CASE WHEN count(*) >= 2 AND var_pop(tr.tr) > 0 AND var_pop(mx.rating) > 0 THEN corr(tr.tr, mx.rating) END AS corr
  FROM tr JOIN mx USING (movieId) WHERE mx.userId <> tr.target_user GROUP BY tr.target_user, mx.userId),
ov AS (SELECT pr.*, sz.target_movies FROM pr JOIN sz USING (target_user) WHERE shared > 0.6 * target_movies),
nb AS (SELECT target_user, userId, corr FROM ov WHERE corr IS NOT NULL AND corr >= 0.65),
ub AS (SELECT nb.target_user, d.movieId, avg(nb.corr * d.rating) AS score FROM nb JOIN d USING (userId) GROUP BY nb.target_user, d.movieId HAVING avg(nb.corr * d.rating) > 3.5),
ubr AS (SELECT *, row_number() OVER (PARTITION BY target_user ORDER BY score DESC, movieId) AS rk FROM ub),
sd AS (SELECT userId AS target_user, arg_max(movieId, (timestamp, -movieId)) AS movieId, max(timestamp) AS rated_at FROM ratings
  WHERE rating = 5.0 AND userId IN (SELECT target_user FROM t) GROUP BY userId),
sr AS (SELECT DISTINCT movieId AS seed FROM sd),
su AS (SELECT sr.seed, mx.userId, mx.rating AS sr FROM sr JOIN mx ON mx.movieId = sr.seed),
ic AS (SELECT su.seed, mx.movieId, CASE WHEN count(*) >= 2 AND var_pop(su.sr) > 0 AND var_pop(mx.rating) > 0 THEN corr(su.sr, mx.rating) END AS corr
  FROM su JOIN mx USING (userId) WHERE mx.movieId <> su.seed GROUP BY su.seed, mx.movieId),
ib AS (SELECT sd.target_user, ic.movieId, ic.corr FROM sd JOIN ic ON ic.seed = sd.movieId WHERE ic.corr IS NOT NULL),
ibr AS (SELECT *, row_number() OVER (PARTITION BY target_user ORDER BY corr DESC, movieId) AS rk FROM ib)
SELECT target_user, 'user_based' AS source, CAST(rk AS INTEGER) AS rank, ubr.movieId, m.title, score AS value FROM ubr LEFT JOIN movies m USING (movieId) WHERE rk <= 5
UNION ALL
SELECT target_user, 'item_based' AS source, CAST(rk AS INTEGER) AS rank, ibr.movieId, m.title, corr AS value FROM ibr LEFT JOIN movies m USING (movieId) WHERE rk <= 5
