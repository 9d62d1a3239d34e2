-- with: _spend
SELECT f.csp, f.bu_id, max(f.n) AS n,
       CASE WHEN max(f.n) = 1 THEN 0.0 ELSE regr_slope(f.spent, f.position) END AS slope,
       CASE WHEN max(f.n) = 1 THEN max(f.spent) ELSE regr_intercept(f.spent, f.position) END AS intercept
FROM filled f WHERE f.month_count < 6
GROUP BY f.csp, f.bu_id
